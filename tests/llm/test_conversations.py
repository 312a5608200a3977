"""Conversation repair and chat transcripts, on small made-up turns."""

from __future__ import annotations

import itertools
import random

from parcelmart.llm.chat_format import CONTROL, format_branches, read_learned, read_turns, root_to_leaf_paths
from parcelmart.llm.dialogue_repair import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, role_text string"


def applied(turns: str, edits: str) -> tuple[int, str] | None:
    """Cost and roles after the edits of ``edits``; None where they do not fit the turns."""
    cost, roles, at = 0, "", 0
    for edit in edits:
        answer = "a" if roles[-1:] == "u" else "u"
        if edit == "I":
            cost, roles = cost + 3, roles + answer
            continue
        if at == len(turns):
            return None
        initial, fault, at = turns[at], turns[at + 1], at + 2
        if edit == "D":
            cost += 4
        elif fault in "bx":
            return None
        else:
            cost += 3 * (fault == "t") + 3 * (edit == "R")
            roles += initial if edit == "K" else answer
    pairs = roles.removeprefix("s")
    sound = not roles or pairs and pairs == "ua" * (len(pairs) // 2)
    return (cost, roles) if at == len(turns) and sound else None


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for n in range(5):
        for _ in range(12):
            turns = "".join(rng.choice("sua-") + rng.choice("..tbx") for _ in range(n))
            tried = ("".join(e) for length in range(n + 3) for e in itertools.product("DIKR", repeat=length))
            assert cheapest_edits(turns) == min((found[0], e) for e in tried if (found := applied(turns, e))), turns


def test_long_conversations_join_their_stretches():
    cost, edits = cheapest_edits("s." + "u.a." * 3000 + "u.")
    assert (cost, edits) == (3, "K" * 6002 + "I")


def test_repaired_turns_follow_the_edits(spark):
    # Made-up turns; extra columns with clashing names are dropped.
    rows = [
        (1, None, "user", "Hello there.", "x"), (1, 1, "user", "Hello there.", "x"), (1, 4, "assistant", "I see", "x"),
        (2, 1, "assistant", "Yes.", "x"), (3, 1, None, None, "x"), (None, 1, "user", "Anyone?", "x"), (None, 2, "assistant", "No.", "x"),
    ]
    plans, repaired = repair_conversations(spark, spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KDK"), 2: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert sorted((tuple(r) for r in repaired.where("conv_id > 0").collect())) == [
        (1, 0, "user", "Hello there.", "K"), (1, 1, "assistant", "I see", "K"), (2, 0, "user", "", "I"), (2, 1, "assistant", "Yes.", "K"),
    ]
    assert repair_conversations(spark, spark.createDataFrame([], TURNS))[1].collect() == []


MESSAGES = "tree string, message long, parent long, role string, text string, score double, leaf string"


def test_paths_of_a_reply_tree(spark):
    chain = [("deep", i, i - 1 if i else None, "user", "", 0.0, "") for i in range(21)]
    circle = [("round", 1, 2, "user", "", 0.0, ""), ("round", 2, 1, "user", "", 0.0, "")]
    fork = [(None, 1, 9, "user", "", 0.0, ""), (None, 2, 1, "user", "", 0.0, ""), (None, 3, 1, "user", "", 0.0, "")]
    found = root_to_leaf_paths(spark, spark.createDataFrame(chain + circle + fork, MESSAGES)).collect()
    expected = [("deep", 20, i, i) for i in range(21)] + [(None, 2, 1, 0), (None, 2, 2, 1), (None, 3, 1, 0), (None, 3, 3, 1)]
    assert sorted((r.tree or "", r.leaf, r.message, r.depth) for r in found) == sorted((t or "", *x) for t, *x in expected)


def test_transcripts_read_back_exactly(spark):
    # Made-up messages that imitate template marks.
    hostile = "".join(CONTROL) + "<\\s> <\\\\/s> [\\INST] \n é𝄞"
    rows = [
        ("t", 1, None, "user", hostile, 0.0, "x"), ("t", 2, 1, "assistant", hostile, 0.9, "x"), ("t", 3, 1, "assistant", None, 0.1, "x"),
        ("t", 4, 2, "tool\nresult </s>", "ok", None, "x"), ("t", 1, None, "user", hostile, 0.0, "x"), ("t", None, 1, "user", "lost", 1.0, "x"),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    first, second = format_branches(spark, messages).orderBy("rank").collect()
    assert (first.leaf, second.leaf) == (4, 3)
    assert read_turns(first.formatted) == [("user", hostile), ("assistant", hostile), ("tool\nresult </s>", "ok")]
    assert read_learned(first.formatted, first.mask) == [hostile] and read_learned(second.formatted, second.mask) == [""]
    assert [r.leaf for r in format_branches(spark, messages, branches=1).collect()] == [4]
    assert format_branches(spark, messages.limit(0)).collect() == []
