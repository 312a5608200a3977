"""Latest ledger entries per waybill and type, maintained from a stream of ledger rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators.reshape import latest_per_key
from parcelmart.plans.ledger import LEDGER_COLUMNS
from parcelmart.session import scratch_path
from parcelmart.sources.tables import stream_path, table_path
from parcelmart.streaming.changelog import MAX_FILES_PER_TRIGGER, merged_view, upsert_batch

LEDGER_SCHEMA = (
    "pg_trx_id bigint, pg_trx_stt_no string, pg_trx_type string, pg_trx_amount decimal(18,2), "
    "pg_trx_activity string, pg_trx_created_at timestamp_ntz"
)
KEY = ["pg_trx_stt_no", "pg_trx_type"]
TARGET_SCHEMA = (
    "pg_trx_stt_no string, pg_trx_type string, pg_trx_amount decimal(18,2), "
    "pg_trx_activity string, pg_trx_created_at timestamp_ntz"
)


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, KEY, "pg_trx_created_at")


def start_ledger_latest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
):
    """Start the stream from ledger files at ``source`` into the change log at ``target``.

    Each micro-batch writes its rows at the latest time per (waybill, type).
    Progress lives in ``checkpoint``; a restarted query resumes from there.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).filter(
        F.col("pg_trx_stt_no").isNotNull() & F.col("pg_trx_type").isNotNull() & F.col("pg_trx_created_at").isNotNull()
    ).select(*LEDGER_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, target, _latest, LEDGER_COLUMNS)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_ledger_view(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: latest entries per waybill and type."""
    return merged_view(spark, target, _latest, TARGET_SCHEMA).select(*LEDGER_COLUMNS)


def ledger_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the ledger table until it has caught up; return the maintained table.

    The change log and progress are kept in a fresh folder below the cluster's
    checkpoint directory.
    """
    base = scratch_path(spark, "ledger-stream-latest")
    target, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    query = start_ledger_latest(spark, stream_path(spark, table_path(root, "ledger_entry")), target, checkpoint)
    query.awaitTermination()
    return latest_ledger_view(spark, target)
