"""Reply trees as chat transcripts for training.

Messages name the message they answer.  Every way from a tree's root to one of
its leaves is a conversation.  Self-joins find these ways: each doubles the
stretch that a message can look back, so a thousand replies take ten joins.  The
branches of a tree are ranked by their mean score, and each chosen one becomes
one text with a mask of what a model should learn to say.

A turn is ``<s>role``, a line break, the text and ``</s>``.  Control strings of
common chat templates inside a text get a backslash behind their first
character; reading back takes it away again.
"""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.common import stored

#: Marks of a turn.
TURN_START, TURN_END = "<s>", "</s>"
#: Control strings that no text may contain as they are; each starts with ``<`` or ``[``.
CONTROL = (TURN_START, TURN_END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
#: The role whose texts a model learns.
LEARNED_ROLE = "assistant"

_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN, _ESCAPED = rf"([<\[]\\*)(?={_REST})", rf"([<\[]\\*)\\(?={_REST})"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, _PLAIN, r"$1\\")


def unescaped(text: str) -> str:
    return re.sub(_ESCAPED, r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = (turn[len(TURN_START) :].split("\n", 1) for turn in formatted.split(TURN_END)[:-1])
    return [(unquote_plus(role), unescaped(text)) for role, text in turns]


def read_learned(formatted: str, mask: list) -> list[str]:
    """The texts under ``mask``, pairs of start and length in code points."""
    return [unescaped(formatted[start : start + length]) for start, length in mask]


def root_to_leaf_paths(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """One row per leaf and message on its way: tree, leaf, message, depth (from 0 at the root).

    ``messages`` has tree, message and parent; one row per message of a tree.  A
    parent that is null or not in the tree makes a message a root.  Messages
    that answer each other in a circle have no root and are left out.
    """
    own = messages.select("tree", "message", "parent")
    known = own.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"))
    linked = own.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("_message")), "left")
    linked = stored(spark, linked.select("tree", "message", F.col("_message").alias("before")), "replies")
    answered = linked.where(F.col("before").isNotNull()).select(F.col("tree").alias("_tree"), F.col("before").alias("_message")).distinct()
    leaves = linked.join(answered, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("message") == F.col("_message")), "left_anti")

    jumps, links, last = [], linked.where(F.col("before").isNotNull()), -1
    while (count := links.count()) not in (0, last):  # the same count again: only circles are left
        jumps.append(links)
        further = links.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"), F.col("before").alias("_before"))
        joined = links.join(further, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("before") == F.col("_message")))
        links, last = stored(spark, joined.select("tree", "message", F.col("_before").alias("before")), "reply-jumps"), count

    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("back"))
    for power, step in reversed(list(enumerate(jumps))):
        step = step.select(F.col("tree").alias("_tree"), F.col("message").alias("_message"), F.col("before").alias("_before"))
        moved = paths.join(step, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("message") == F.col("_message")))
        paths = paths.unionByName(moved.select("tree", "leaf", F.col("_before").alias("message"), (F.col("back") + 2**power).alias("back")))
        paths = stored(spark, paths, "reply-paths")
    return paths.withColumn("depth", F.max("back").over(W.partitionBy("tree", "leaf")) - F.col("back")).drop("back")


def best_branches(paths: DataFrame, scores: DataFrame, branches: int | None) -> DataFrame:
    """Add rank (1 for a tree's branch of the highest mean score, ties by leaf) and keep ``branches`` of each tree (None: all)."""
    same = paths["tree"].eqNullSafe(scores["tree"]) & (paths["message"] == scores["message"])
    means = paths.join(scores, same).groupBy(paths["tree"], "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = means.withColumn("rank", F.row_number().over(W.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    ranked = ranked.select(F.col("tree").alias("_tree"), F.col("leaf").alias("_leaf"), "rank")
    return paths.join(ranked, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("leaf") == F.col("_leaf"))).drop("_tree", "_leaf")


def format_branches(spark: SparkSession, messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Each chosen branch as one conversation: tree, leaf, rank, formatted and mask.

    ``messages`` has tree, message, parent, role, text and score; further
    columns are dropped.  Null roles and texts are empty, null scores 0, and
    null trees make one tree.  Messages without an id are left out; of rows with
    one id in a tree, the least one counts.  ``mask`` lists start and length, in
    code points, of every assistant text in ``formatted``.
    """
    rows = messages.where(F.col("message").isNotNull()).groupBy("tree", "message").agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
    rows = stored(spark, rows.select("tree", "message", "m.*"), "messages")
    chosen = best_branches(root_to_leaf_paths(spark, rows), rows.select("tree", "message", "score"), branches)
    role = F.coalesce("role", F.lit(""))
    head, body = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")), escaped(F.coalesce("text", F.lit("")))
    turns = rows.select(
        F.col("tree").alias("_tree"), F.col("message").alias("_message"), head.alias("head"), body.alias("body"), (role == LEARNED_ROLE).alias("learned")
    )
    placed = chosen.join(turns, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("message") == F.col("_message")))
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    before = F.coalesce(F.sum(length).over(W.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("learned"), F.struct((before + F.char_length("head")).alias("start"), F.char_length("body").cast("long").alias("length")))
    placed = placed.select("tree", "leaf", "rank", "depth", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), span.alias("span"))
    whole = placed.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "span"))).alias("t"))
    return whole.select("tree", "leaf", "rank", F.array_join("t.turn", "").alias("formatted"), F.array_compact("t.span").alias("mask"))


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees without branches: each turn answers the one before.

    Turns are taken in the order of ``turn`` (nulls first), then role and text.
    """
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree"), "role", "text", place.alias("message"))
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
