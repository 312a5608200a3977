"""Connected components, and streams of sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import broadcast_if_small, stored

#: Ids up to which their labels are sent to all executors instead of shuffling the edges.
SMALL_SIDE = 1_000_000


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every id in ``edges`` (columns a, b; no nulls): id, component (its smallest id).

    Each round gives an id the smallest label among its neighbours and then
    the label of that label, so long chains shrink quickly.  Minima are
    aggregated before the shuffle; an id with very many neighbours is no burden.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(spark, edges.select(ends.alias("e")).select("e.*").distinct(), "edges")
    labels = stored(spark, both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("component")), "labels")
    n = labels.count()
    while True:
        known = broadcast_if_small(labels, n, SMALL_SIDE)
        near = both.join(known.withColumnsRenamed({"id": "b", "component": "label"}), "b").groupBy("a").agg(F.min("label").alias("near"))
        hooked = near.withColumnRenamed("a", "id").join(known, "id").select("id", F.least("component", "near").alias("next"), "component")
        further = hooked.join(known.withColumnsRenamed({"id": "next", "component": "further"}), "next")
        least = F.least("next", "further")
        moved = stored(spark, further.select("id", least.alias("component"), (least != F.col("component")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str], least: int = 1) -> Iterator[pd.DataFrame]:
    """Whole groups of rows from batches that are sorted by ``keys``, several groups at once.

    Every frame but the last has ``least`` rows or more and holds complete
    groups only; the last group of a batch waits for the next batch.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for rows in batches:
        if rows.empty:
            continue
        if held and size >= least:
            own = pd.concat([*held, rows], ignore_index=True)
            last = (own[keys] == own[keys].iloc[-1]).all(axis=1).to_numpy()
            start = len(own) - int(np.argmin(last[::-1])) if not last.all() else 0
            if start:
                yield own.iloc[:start].reset_index(drop=True)
            held, size = [own.iloc[start:]], len(own) - start
        else:
            held.append(rows)
            size += len(rows)
    if held:
        yield pd.concat(held, ignore_index=True)
