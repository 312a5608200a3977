"""Streaming loads of the piece scan history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.operators.clean import FAILED_COLUMN, strict_cast, with_typed
from parcelmart.operators.reshape import first_row_per_key
from parcelmart.plans.pieces import PIECE_TYPES
from parcelmart.session import scratch_path
from parcelmart.sources.tables import stream_path, table_path
from parcelmart.streaming.changelog import BATCH_COLUMN, MAX_FILES_PER_TRIGGER, merged_view, upsert_batch

RAW_SCHEMA = ", ".join(f"{c} string" for c in PIECE_TYPES)
_SQL_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}
TYPED_SCHEMA = ", ".join(f"{c} {_SQL_TYPES[k]}" for c, k in PIECE_TYPES.items())
TYPED_COLUMNS = list(PIECE_TYPES)

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _newest_load(rows: DataFrame) -> DataFrame:
    """One row per ``history_id``: the greatest ``process_created`` (NULL lowest; ties: any)."""
    order = [F.col("process_created").desc_nulls_last(), F.col("history_created_at").desc_nulls_last()]
    return first_row_per_key(rows, "history_id", order)


def start_piece_history_load(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
):
    """Start the typed upsert of landed piece history into the change log at ``target``.

    Rows with a value that does not cast go to ``quarantine`` (one folder per
    micro-batch, with the failing column); rows without ``history_id`` are
    dropped; the rest replace their ``history_id``'s row when loaded later.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (quarantine, then upsert) rather than
        # cached: re-reading its files costs less than caching wide text rows.
        step = with_typed(batch, PIECE_TYPES, "_typed_")
        bad = step.filter(F.col(FAILED_COLUMN).isNotNull()).select(*TYPED_COLUMNS, FAILED_COLUMN)
        bad.write.mode("overwrite").parquet(os.path.join(quarantine, f"{BATCH_COLUMN}={batch_id}"))
        good = step.filter(F.col(FAILED_COLUMN).isNull()).select(
            *[(F.col(f"_typed_{c}") if k != "string" else F.col(c)).alias(c) for c, k in PIECE_TYPES.items()]
        ).filter(F.col("history_id").isNotNull())
        upsert_batch(spark, good, batch_id, target, _newest_load, TYPED_COLUMNS)

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def piece_history_view(spark: SparkSession, target: str) -> DataFrame:
    return merged_view(spark, target, _newest_load, TYPED_SCHEMA).select(*TYPED_COLUMNS)


def piece_history_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the staging table into the typed piece-history table; return the table."""
    base = scratch_path(spark, "piece-history-stream")
    target = os.path.join(base, "table")
    query = start_piece_history_load(
        spark, stream_path(spark, table_path(root, "piece_history_raw")), target,
        os.path.join(base, "quarantine"), os.path.join(base, "checkpoint"),
    )
    query.awaitTermination()
    return piece_history_view(spark, target)


HUB_SCHEMA = "history_location string, hour timestamp_ntz, scans bigint"


def _greatest_count(rows: DataFrame) -> DataFrame:
    """The newest count per hub and hour; counts only ever grow."""
    return rows.groupBy("history_location", "hour").agg(F.max("scans").alias("scans"))


def start_hub_hourly_scans(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    state_partitions: int | None = None,
    state_store_provider: str = ROCKSDB_STATE_STORE,
):
    """Start the streaming count of scans per hub and hour of scan time.

    No watermark: a scan arriving weeks late still updates its hour, so the
    counts are final once every row has arrived.  The state holds one count per
    (hub, hour).  Each micro-batch writes the updated counts to the change log.
    ``state_partitions`` (default: the cluster's cores) fixes the number of
    state-store partitions when the checkpoint is created; a restarted query
    keeps the number stored in its checkpoint.  The state lives in RocksDB by
    default (off the executor heap, so it may outgrow memory).
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    at = strict_cast(F.col("history_created_at"), "timestamp")
    counts = (
        reader.parquet(source)
        .select("history_location", D.truncate_hour(at).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .groupBy("history_location", "hour")
        .agg(F.count(F.lit(1)).alias("scans"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, target, _greatest_count, ("history_location", "hour", "scans"))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    # Both settings are recorded in a new checkpoint; a restart keeps its own.
    start_conf = {"spark.sql.shuffle.partitions": str(partitions), STATE_PROVIDER_CONF: state_store_provider}
    previous = {k: spark.conf.get(k, None) for k in start_conf}
    for k, v in start_conf.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hub_hourly_view(spark: SparkSession, target: str) -> DataFrame:
    return merged_view(spark, target, _greatest_count, HUB_SCHEMA).select("history_location", "hour", "scans")


def hub_hourly_scans_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the piece history and return the final scans per hub and hour."""
    base = scratch_path(spark, "hub-hourly-scans")
    target = os.path.join(base, "table")
    query = start_hub_hourly_scans(
        spark, stream_path(spark, table_path(root, "piece_history_raw")), target, os.path.join(base, "checkpoint")
    )
    query.awaitTermination()
    return hub_hourly_view(spark, target)
