"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn.  Each turn may be kept, given the other side's role,
or deleted, and empty turns may be inserted; the cheapest edits are the shortest
way through a graph.  A way's weight is one integer: its high digits are the
cost and its low digits spell the edits, left-aligned with zeros behind them, so
that the ordinary minimum of integers also breaks ties in favour of the edits
that come first in the alphabet.

The way is put together from stretches: the weights of all ways through a
stretch, from each state to each, follow from those of its two halves.  Texts
take no part in this; only a conversation's letters, two for each turn, meet in
one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.common import prepare_workers, stored

#: Costs of the edits, and of a cut-short turn that stays.
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
#: Edits in alphabetical order; their digits are 1 to 4, and a digit has four bits.
EDITS, BITS = "DIKR", 4
#: What stands last: nothing, the system turn, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Roles by their first letter, and neighbours that a sound conversation may have.
INITIALS, SOUND_PAIRS = "sua", ("su", "ua", "au")
#: Faults of a turn: blank, duplicate, truncated, none.  Of equal turns the first in this alphabet comes first, so a duplicate comes last.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bxt."
#: Characters by which texts of one turn and role are put in order.
ORDERED_CHARS = 32
#: Turns of which a stretch's weights are remembered.
SHORT = 8

Weights = dict[tuple[int, int], int]


def _answer(state: int) -> int:
    """Whose turn it is after ``state``."""
    return ASSISTANT if state == USER else USER


def _turn_weights(initial: str, fault: str) -> Weights:
    """All ways past one turn, with or without an inserted turn before it; two digits wide.

    More than one inserted turn in a row never pays: two of them lead back to
    where they began, or stand for a lone system turn that is cheaper to delete.
    """
    ways: Weights = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        digits = "".join(str(EDITS.index(e) + 1) for e in edits).ljust(2, "0")
        weight = cost << 2 * BITS | int(digits, 16)
        ways[start, end] = min(weight, ways.get((start, end), weight))

    kept = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}.get(initial, {})
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    for start in range(4):
        for state, cost, edits in ((start, 0, ""), (_answer(start), INSERT_COST, "I")):
            offer(start, state, cost + DELETE_COST, edits + "D")
            if fault not in (BLANK, DUPLICATE):
                offer(start, _answer(state), cost + more + REROLE_COST, edits + "R")
                if state in kept:
                    offer(start, kept[state], cost + more, edits + "K")
    return ways


def _joined(first: Weights, width: int, second: Weights, more: int) -> Weights:
    """Weights of all ways through two stretches, ``width`` and ``more`` digits wide."""
    ways: Weights = {}
    ones, further_ones = (1 << BITS * width) - 1, (1 << BITS * more) - 1
    for (start, middle), x in first.items():
        edits = x & ones
        free = ((edits & -edits).bit_length() - 1) // BITS * BITS
        moved = (x >> BITS * width << BITS * (width + more)) + (edits << BITS * more)
        for end in range(4):
            y = second.get((middle, end))
            if y is not None:
                weight = moved + (y >> BITS * more << BITS * (width + more)) + ((y & further_ones) << free)
                if weight < ways.get((start, end), weight + 1):
                    ways[start, end] = weight
    return ways


def _stretch(turns: str) -> Weights:
    """Weights of all ways through ``turns``, as many digits wide as ``turns`` has letters."""
    return _short_stretch(turns) if len(turns) <= 2 * SHORT else _halves(turns)


def _halves(turns: str) -> Weights:
    at = len(turns) // 4 * 2
    return _joined(_stretch(turns[:at]), at, _stretch(turns[at:]), len(turns) - at)


@lru_cache(maxsize=100_000)
def _short_stretch(turns: str) -> Weights:
    return _turn_weights(*turns) if len(turns) == 2 else _halves(turns)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits; ``turns`` has a role's initial and a fault for each turn."""
    if not turns:
        return 0, ""
    end = {(NOTHING, NOTHING): 0, (ASSISTANT, ASSISTANT): 0, (USER, ASSISTANT): INSERT_COST << BITS | EDITS.index("I") + 1}
    ways = _joined(_stretch(turns), len(turns), end, 1)
    best = min(ways[w] for w in ((NOTHING, NOTHING), (NOTHING, ASSISTANT)) if w in ways)
    width = len(turns) + 1
    digits = f"{best & (1 << BITS * width) - 1:0{width}x}".rstrip("0")
    return best >> BITS * width, digits.translate(str.maketrans("1234", EDITS))


def _faults(text: Column, repeated: Column) -> Column:
    visible = F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")
    return F.when(visible == "", BLANK).when(repeated, DUPLICATE).when(~visible.rlike(r"[.!?]$"), TRUNCATED).otherwise(SOUND)


def _ordered(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text without null roles and texts; ``_start`` and ``_hash`` order rows of one turn."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumn("_start", F.substring("text", 1, ORDERED_CHARS)).withColumn("_hash", F.xxhash64("text"))


def repair_plans(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it; one row per ``conv_id``.

    ``turns`` has conv_id, turn, role and text; further columns are dropped.
    Turns are taken in the order of ``turn`` (nulls first), then role and text
    (its first 32 characters, then a hash).
    Null texts are blank, null roles nobody's, and null conversation ids make
    one conversation.  Returns gaps (missing numbers between the least and the
    greatest turn), the numbers of turns whose first fault is blank, duplicate
    or truncated, illegal (neighbours that may not follow each other), cost and
    audit: the edits' initials in order (Keep, Rerole, Delete, Insert).
    """
    prepare_workers(spark)
    rows = _ordered(turns).repartition("conv_id")
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", "_hash").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin(*INITIALS), initial).otherwise("-"), F.col("_fault"))
    # The fault is found before the window, so that no text is sorted there.
    rows = rows.withColumn("_fault", _faults(F.col("text"), F.lit(False))).drop("text").withColumn("_repeated", earlier > 1)
    rows = rows.withColumn("_fault", F.when(F.col("_repeated") & (F.col("_fault") != BLANK), DUPLICATE).otherwise(F.col("_fault")))
    count = lambda fault: F.count_if(F.col("_fault") == fault)
    plans = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "_start", "_hash", letters.alias("letters")))).alias("_turns"),
    )

    @F.pandas_udf("illegal long, cost long, audit string")
    def plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for conversations in batches:
            found = []
            for letters in conversations:
                initials = letters[::2]
                illegal = sum(pair not in SOUND_PAIRS for pair in map("".join, zip(initials, initials[1:], strict=False)))
                found.append((illegal, *cheapest_edits(letters)))
            yield pd.DataFrame(found, columns=["illegal", "cost", "audit"])

    planned = plans.withColumn("_plan", plan(F.array_join("_turns.letters", "")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "_plan.illegal", "_plan.cost", "_plan.audit")


def repaired_turns(spark: SparkSession, turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the mended conversations: conv_id, position (from 0), role, text and edit.

    ``plans`` are the :func:`repair_plans` of the same ``turns``.  A conversation's
    rows come together and in order.  They pass through one task, but one after
    the other: no conversation is held as a whole.
    """
    prepare_workers(spark)
    kind = turns.schema["conv_id"].dataType.simpleString()
    heads = plans.select("conv_id", F.lit(0).alias("_part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("_start"), F.lit(0).cast("long").alias("_hash"), F.col("audit").alias("text"))
    rows = _ordered(turns).withColumn("_part", F.lit(1)).withColumn("turn", F.col("turn").cast("long"))
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "_part", "turn", "role", "_start", "_hash")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, state, position = "", 0, 0, NOTHING, 0
        for batch in batches:
            out = []

            def put(row: int, role: str, text: str, edit: str) -> None:
                nonlocal state, position
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                out.append((row, position, role, text, edit))
                position += 1

            def insert(row: int) -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    put(row, ("user", "assistant")[_answer(state) == ASSISTANT], "", "I")
                    at += 1

            columns = (batch.column(c).to_pylist() for c in ("_part", "role", "text"))
            for i, (part, role, text) in enumerate(zip(*columns, strict=True)):
                if part == 0:
                    audit, at, last, state, position = text, 0, len(text.rstrip("I")), NOTHING, 0
                    continue
                insert(i)
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(i, role if edit == "K" else ("user", "assistant")[_answer(state) == ASSISTANT], text, edit)
                if at == last:
                    insert(i)
            rows, *values = zip(*out, strict=True) if out else ([],) * 5
            ids = batch.column("conv_id").take(pa.array(rows, "int64"))
            arrays = [ids, *(pa.array(v, t) for v, t in zip(values, ("int64", "string", "string", "string"), strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "position", "role", "text", "edit"])

    return ordered.select("conv_id", "_part", "role", "text").mapInArrow(mend, f"conv_id {kind}, position long, role string, text string, edit string")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored :func:`repair_plans` of ``turns`` and the :func:`repaired_turns`."""
    plans = stored(spark, repair_plans(spark, turns), "repair-plans")
    return plans, repaired_turns(spark, turns, plans)
