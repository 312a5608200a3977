"""What changes SLA results, and which late deliveries lost their time where.

The stored SLA tables are kept up to date without being rebuilt: a run finds the
waybills whose inputs differ from those of the stored rows and computes only
these anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.plans.corporate import greatest_promises
from parcelmart.plans.journeys import cargo_summary, milestones_of
from parcelmart.plans.logistics import (
    DEFAULT_AS_OF,
    SLA_MART_DAYS,
    mart_bookings,
    with_agreed_product,
    with_journeys,
    with_leg_durations,
    with_promised_days,
    with_sla_outcome,
    without_test_bookings,
)
from parcelmart.plans.tracking import with_tracked_status
from parcelmart.session import scratch_path
from parcelmart.sources.keyed import KeyedTable
from parcelmart.sources.tables import Tables

#: What the SLA table says about a waybill.
SLA_VALUES = ("last_status", "act_sla", "diff_sla", "on_process")


def judged_once(waybill: DataFrame, t: Tables) -> DataFrame:
    """Waybills with the product of their client's agreement and the greatest promise for it."""
    return with_promised_days(with_agreed_product(waybill, t.corporate_sla), *greatest_promises(t.district, t.lane_estimate))


# --- the stored SLA table and re-checked tracking replies ------------------------------------


def sla_values(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The SLA table: status, days and verdict of every waybill, judged once."""
    t = Tables(spark, root)
    return with_sla_outcome(judged_once(t.waybill, t), as_of).select("stt_id", "stt_no", *SLA_VALUES)


def sla_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Waybills whose SLA values change after re-checked tracking replies, with the new values and the old verdict.

    Only waybills that the replies bring up to date are judged, before and after.
    """
    t = Tables(spark, root)
    booked = t.waybill.withColumns({"_old_status": F.col("last_status"), "_old_pod": F.col("stt_pod_date")})
    rows = judged_once(with_tracked_status(booked, t.tracking_recheck).where("changed"), t)
    new = with_sla_outcome(rows, as_of).withColumns({f"_new_{c}": F.col(c) for c in SLA_VALUES})
    old = with_sla_outcome(new.withColumns({"last_status": F.col("_old_status"), "stt_pod_date": F.col("_old_pod")}), as_of)
    same = F.struct(*SLA_VALUES).eqNullSafe(F.struct(*[F.col(f"_new_{c}").alias(c) for c in SLA_VALUES]))
    return old.where(~same).select("stt_id", "stt_no", F.col("on_process").alias("old_on_process"), *[F.col(f"_new_{c}").alias(c) for c in SLA_VALUES])


def refresh_sla_values(spark: SparkSession, root: str, table: KeyedTable, as_of: str = DEFAULT_AS_OF) -> KeyedTable:
    """Replace the rows of changed waybills in the stored SLA table (keyed by ``stt_id``); the others stay as they are."""
    return table.replace(sla_refresh(spark, root, as_of).drop("old_on_process"))


# --- the stored SLA mart -----------------------------------------------------------------------


def _fingerprints(bookings: DataFrame, t: Tables) -> DataFrame:
    """One number per waybill number for all that its mart rows are made of.

    The sum of row hashes does not depend on their order.  Only hashes are
    shuffled; the bookings' own part covers every lookup that applies to them.
    """
    hashed = lambda df, kind: df.select("stt_no", F.xxhash64(F.lit(kind), *[c for c in df.columns if c != "stt_no"]).alias("h"))
    legs = t.waybill.select("stt_id", "stt_no").join(t.cargo_leg.distinct(), "stt_id")
    parts = hashed(bookings, "booking").distinct().unionByName(hashed(t.milestone, "milestone").distinct()).unionByName(hashed(legs, "cargo"))
    sums = parts.groupBy("stt_no").agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("inputs"))
    return sums.join(bookings.select("stt_no").distinct(), "stt_no", "left_semi")


def refresh_sla_mart(spark: SparkSession, root: str, path: str, as_of: str = DEFAULT_AS_OF, days: int = SLA_MART_DAYS, folders: int = 64) -> tuple[KeyedTable, DataFrame]:
    """Bring the SLA mart stored at ``path`` up to date; returns it and the waybill numbers that were computed anew.

    The mart is :func:`parcelmart.plans.logistics.sla_mart` with one more
    column, ``inputs``.  A waybill number is computed anew if its bookings,
    milestones, cargo legs or any lookup value of theirs changed; open
    shipments also change with the date of ``as_of``.  Bookings before the
    window keep their rows, and a row keeps the batch date on which it was computed.
    """
    t = Tables(spark, root)
    bookings = mart_bookings(t, as_of, days)
    current = _fingerprints(bookings, t)
    stored = KeyedTable(spark, path, "stt_no") if KeyedTable.exists(spark, path) else None
    if stored is not None:
        known = stored.read().select(F.col("stt_no").alias("_no"), F.col("inputs").alias("_inputs")).distinct()
        current = current.join(known, (F.col("stt_no") == F.col("_no")) & (F.col("inputs") == F.col("_inputs")), "left_anti")
    changed_path = scratch_path(spark, "changed-waybills")
    current.write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    own = lambda df: df.join(changed.select("stt_no"), "stt_no", "left_semi")
    rows = with_journeys(own(bookings), own(t.waybill), own(t.milestone), t.cargo_leg, as_of).join(changed, "stt_no")
    table = KeyedTable.create(rows, path, "stt_no", folders) if stored is None else stored.replace(rows)
    return table, changed.select("stt_no")


# --- late deliveries -------------------------------------------------------------------------------

#: Legs of a delivery in their order.
LEGS = ("first_mile", "middle_mile", "last_mile")


def late_delivery_causes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each late delivery the leg that took longest beyond its usual days, with the cargo route and modes.

    Usual are the mean days of deliveries on time between the same two cities,
    or of all deliveries on time where there are none.
    """
    t = Tables(spark, root)
    w = without_test_bookings(t.waybill).select(
        "stt_id", "stt_no", "source", "client_code", "product", "origin", "destination", "origin_district", "destination_district",
        "stt_booked_at", "stt_pod_date", "last_status",
    )
    judged = with_sla_outcome(judged_once(w, t), as_of).where(F.col("on_process").isin("Meet SLA", "Late SLA"))
    judged = judged.select("stt_id", "stt_no", "origin", "destination", "sla_max", "act_sla", "on_process")
    legs = with_leg_durations(milestones_of(t.waybill, t.piece_history_raw)).select("stt_no", *LEGS)
    # Written once: the scans behind it are read for three results.
    path = scratch_path(spark, "judged-deliveries")
    judged.join(legs, "stt_no", "left").write.parquet(path)
    timed = spark.read.parquet(path)
    on_time, late = timed.where(F.col("on_process") == "Meet SLA"), timed.where(F.col("on_process") == "Late SLA")
    lanes = on_time.groupBy(F.col("origin").alias("_origin"), F.col("destination").alias("_destination")).agg(*[F.avg(leg).alias(f"_{leg}") for leg in LEGS])
    overall = on_time.agg(F.struct(*[F.avg(leg).alias(leg) for leg in LEGS])).scalar()
    rows = late.join(lanes, (F.col("origin") == F.col("_origin")) & (F.col("destination") == F.col("_destination")), "left").withColumn("_overall", overall)
    excess = [F.round(F.col(leg) - F.coalesce(F.col(f"_{leg}"), F.col(f"_overall.{leg}")), 6) for leg in LEGS]
    # The greatest excess, of equal ones the earliest leg; a leg without a value never counts.
    slowest = F.array_max(F.filter(F.array(*[F.struct(x.alias("excess"), F.lit(-i).alias("place")) for i, x in enumerate(excess)]), lambda s: s["excess"].isNotNull()))
    cargo = cargo_summary(t.waybill, t.cargo_leg).select("stt_no", "modes", "route")
    rows = rows.withColumn("_slowest", slowest).join(cargo, "stt_no", "left")
    name = F.when(F.col("_slowest").isNotNull(), F.element_at(F.array(*map(F.lit, LEGS)), 1 - F.col("_slowest.place")))
    return rows.select("stt_id", "stt_no", "sla_max", "act_sla", name.alias("slow_leg"), F.col("_slowest.excess").alias("excess_days"), "modes", "route")
