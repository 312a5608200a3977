"""Keyed upserts from a stream into plain Parquet, exactly once.

Parquet has no row-level update, so an upserted table is kept as a change log:
each micro-batch writes its own rows, merged within the batch, into a folder
``batch_id=<n>``.  The current table is the merge of all of them
(:func:`merged_view`).  A merge picks rows per key, such as the newest, and must
not depend on how rows are grouped into batches.  A micro-batch that runs again
after a failure overwrites its own folder, so replays neither lose nor double rows.

Reading the whole log would take longer as the stream ages, so every
``snapshot_every`` batches the current table is also written as a
snapshot ``_snapshots/<n>`` (covering batches up to ``n``).  Readers start
from the newest complete snapshot and read only the batches after it;
partition pruning skips the older batch folders.  :func:`compact` writes the
current view to a new location for other consumers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.sources.tables import child_names

BATCH_COLUMN = "batch_id"


def _has_data(spark: SparkSession, path: str) -> bool:
    return any(n.startswith(BATCH_COLUMN + "=") for n in child_names(spark, path))


SNAPSHOTS = "_snapshots"

#: Batches between two snapshots of the current view.
SNAPSHOT_EVERY = 32

#: Landed files read per micro-batch by the streams of this package, so a
#: first run over a long backlog proceeds in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _snapshot_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{SNAPSHOTS}/{batch_id}"


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Id of the newest completely written snapshot (below ``before`` when given)."""
    ids = sorted((int(n) for n in child_names(spark, f"{path.rstrip('/')}/{SNAPSHOTS}") if n.isdigit()), reverse=True)
    for n in ids:
        if before is not None and n >= before:
            continue
        if "_SUCCESS" in child_names(spark, _snapshot_path(path, n)):
            return n
    return None


def read_log(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """The change-log rows (with their ``batch_id``) a current view needs; None before the first batch.

    These are the newest snapshot below ``before`` (its rows carry the
    snapshot's id) and the batches written after it.
    """
    if not _has_data(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    log = reader.parquet(path)
    snap_id = newest_snapshot(spark, path, before)
    if snap_id is None:
        return log
    snap_reader = spark.read if schema is None else spark.read.schema(schema)
    batch_type = log.schema[BATCH_COLUMN].dataType
    snap = snap_reader.parquet(_snapshot_path(path, snap_id)).withColumn(BATCH_COLUMN, F.lit(snap_id).cast(batch_type))
    return snap.unionByName(log.filter(F.col(BATCH_COLUMN) > F.lit(snap_id)))


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    path: str,
    merge: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Write ``batch``, merged within itself, as change-log batch ``batch_id``.

    Older batches are not read, so the cost follows the batch.  After every
    ``snapshot_every``-th batch the merged table is written as a snapshot (0
    turns snapshots off).
    """
    merge(batch.select(*columns)).select(*columns).write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        # Built from older snapshots only: a replayed batch rewrites its own snapshot.
        log = read_log(spark, path, before=batch_id).filter(F.col(BATCH_COLUMN) <= batch_id)
        merge(log.select(*columns)).write.mode("overwrite").parquet(_snapshot_path(path, batch_id))


def merged_view(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The current table: the newest snapshot and all later batches, merged; empty before the first batch."""
    log = read_log(spark, path, schema)
    return spark.createDataFrame([], schema) if log is None else merge(log.drop(BATCH_COLUMN))


def compact(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], schema: str, out: str) -> DataFrame:
    """Write the current table as plain Parquet at ``out`` (a new location) and return it."""
    merged_view(spark, path, merge, schema).write.parquet(out)
    return spark.read.parquet(out)
