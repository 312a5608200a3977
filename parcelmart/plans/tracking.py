"""Tracking-service replies: flattening, status reconciliation and distributed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions.dates import parse_timestamp
from parcelmart.operators.reshape import max_row_per_key
from parcelmart.sources.tables import Tables

#: Fields read from a tracking reply.  Unknown fields are ignored, missing ones are NULL.
REPLY_SCHEMA = (
    "stts array<struct<"
    "stt_no: string, stt_status: string, origin: string, destination: string, product: string, "
    "booked_at: string, chargeable_weight: double, "
    "history: array<struct<status: string, location: string, created_at: string, remarks: string>>"
    ">>"
)

#: Header fields copied from the first waybill of a reply onto each history row.
HEADER_FIELDS = ("stt_no", "stt_status", "origin", "destination", "product", "booked_at", "chargeable_weight")
HISTORY_FIELDS = ("status", "location", "created_at", "remarks")


def parse_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Append ``_first``: the first ``stts`` element of replies that are JSON objects with one.

    NULL, non-JSON, error and empty-``stts`` bodies get NULL.
    """
    parsed = F.from_json(F.col(body_col), REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    return replies.withColumn("_first", F.get(parsed["stts"], 0))


def flatten_history(replies: DataFrame) -> DataFrame:
    """One row per status-history entry of each reply's first waybill, with its header fields."""
    p = parse_replies(replies).filter(F.col("_first").isNotNull())
    exploded = p.select(
        F.col("stt_no").alias("requested_key"),
        "fetched_at",
        "_first",
        F.posexplode(F.col("_first.history")).alias("_pos", "_h"),
    )
    return exploded.select(
        "requested_key",
        "fetched_at",
        (F.col("_pos") + F.lit(1)).cast("int").alias("pos"),
        *[F.col(f"_first.{f}").alias(f) for f in HEADER_FIELDS],
        *[F.col(f"_h.{f}").alias(f) for f in HISTORY_FIELDS],
    )


def tracking_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recorded tracking replies flattened to one row per history entry.

    :func:`parcelmart.sources.files.write_key_batches` writes the numbered
    files of two requested keys each.
    """
    return flatten_history(Tables(spark, root).tracking_reply)


def latest_tracking_status(replies: DataFrame) -> DataFrame:
    """Per normalised key (trimmed, upper case): status of the newest reply with a waybill."""
    p = parse_replies(replies).filter(F.col("_first").isNotNull())
    keyed = p.select(
        F.upper(F.trim(F.col("stt_no"))).alias("key"),
        "fetched_at",
        F.col("_first.stt_status").alias("tracking_status"),
    )
    return max_row_per_key(keyed, "key", ["fetched_at", "tracking_status"])


def status_mismatches(replies: DataFrame, waybill: DataFrame) -> DataFrame:
    """Waybills whose newest tracked status differs from the warehouse status (NULL-aware)."""
    latest = latest_tracking_status(replies)
    w = waybill.select("stt_no", "stt_id", "last_status")
    j = latest.join(w, latest["key"] == w["stt_no"], "inner")
    return j.filter(~F.col("tracking_status").eqNullSafe(F.col("last_status"))).select(
        "stt_no", "stt_id", "tracking_status", "last_status", "fetched_at"
    )


def tracking_status_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_mismatches(t.tracking_reply, t.waybill)


#: What the status sync reads from a reply.
EVENT_SCHEMA = "stts array<struct<history: array<struct<status: string, created_at: string>>>>"


def latest_events(replies: DataFrame) -> DataFrame:
    """Per requested number (trimmed, upper case): time and status of its latest event over all replies.

    Entries without a status or a plain ``yyyy-MM-dd HH:mm:ss`` time do not count.
    """
    entries = F.get(F.from_json("body", EVENT_SCHEMA)["stts"], 0)["history"]
    events = replies.select(F.upper(F.trim("stt_no")).alias("_no"), F.explode(entries).alias("e"))
    at = F.when(F.char_length("e.created_at") == 19, parse_timestamp(F.col("e.created_at")))
    events = events.select("_no", at.alias("at"), F.col("e.status").alias("status")).filter(F.col("at").isNotNull() & F.col("status").isNotNull())
    return events.groupBy("_no").agg(F.max(F.struct("at", "status")).alias("_event"))


def with_tracked_status(waybill: DataFrame, replies: DataFrame) -> DataFrame:
    """All waybills, brought up to date where the tracking service knows a later event; ``changed`` marks them.

    A delivery event also fills a missing delivery date.  Applying the same
    replies again changes nothing.
    """
    latest = latest_events(replies)
    j = waybill.join(latest, waybill["stt_no"] == latest["_no"], "left")
    at, status = F.col("_event.at"), F.col("_event.status")
    changed = F.coalesce(at > F.col("stt_updated_at"), F.lit(False))
    new = {
        "last_status": F.when(changed, status).otherwise(F.col("last_status")),
        "stt_updated_at": F.when(changed, at).otherwise(F.col("stt_updated_at")),
        "stt_pod_date": F.coalesce("stt_pod_date", F.when(changed & (status == "POD"), at)),
    }
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in waybill.columns], changed.alias("changed"))


def tracking_status_sync(spark: SparkSession, root: str) -> DataFrame:
    """Last status, update time and delivery date of every waybill after re-checked tracking replies."""
    t = Tables(spark, root)
    w = t.waybill.select("stt_id", "stt_no", "last_status", "stt_updated_at", "stt_pod_date")
    return with_tracked_status(w, t.tracking_recheck)


def backfill_from_service(keys: DataFrame, key_col: str, fetch, out_path: str | None = None, keys_per_file: int = 2, partitions: int | None = None) -> DataFrame:
    """Look every key up at the tracking service and flatten the replies.

    With ``out_path`` the flattened rows are also written as numbered ``;``
    files holding all rows of ``keys_per_file`` requested keys each (the last
    batch may hold fewer).  The replies are checkpointed to the shared
    checkpoint folder first, so each key is fetched once: later actions and
    recomputation after a lost executor read the saved replies instead of
    calling the service again.
    """
    from parcelmart.session import reliable_checkpoint_dir
    from parcelmart.sources.files import write_key_batches
    from parcelmart.sources.tracking import fetch_by_key

    reliable_checkpoint_dir(keys.sparkSession)
    replies = fetch_by_key(keys, key_col, fetch, partitions).checkpoint(eager=True).select(
        F.col("requested_key").alias("stt_no"), "fetched_at", "body"
    )
    rows = flatten_history(replies)
    if out_path is not None:
        write_key_batches(rows, "requested_key", out_path, keys_per_file)
    return rows
