"""Journeys of parcels: milestones from scans, travel times between hubs, and linehaul legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.operators.clean import strict_cast
from parcelmart.sources.tables import Tables

#: Milestone columns in journey order; each is named after its scan status.
MILESTONES = (
    "bkd", "pup", "sti", "sti_sc", "hnd", "cons", "bagging", "bag", "rts", "cargo_train", "cargo_truck", "cargo_plane",
    "transit", "mis_route", "shortland", "sti_dest", "sti_dest_sc", "del", "hal", "oda", "dex", "sdex", "codrej", "pod",
    "spod", "rejected", "stt_adjusted", "stt_remove", "scrap", "cnx",
)


def milestones_of(waybill: DataFrame, scans: DataFrame) -> DataFrame:
    """One row per waybill number: when it first reached each status.

    Scans shrink to one row per ``stt_id`` before they meet the waybills.
    Statuses without a column and scans without a valid time do not count.
    """
    status = F.translate(F.lower("history_status"), " -", "__")
    timed = scans.select(
        strict_cast(F.col("stt_id"), "bigint").alias("stt_id"), status.alias("_status"), strict_cast(F.col("history_created_at"), "timestamp").alias("_at")
    ).filter(F.col("_at").isNotNull() & F.col("stt_id").isNotNull() & F.col("_status").isin(*MILESTONES))
    first = timed.groupBy("stt_id").agg(*[F.min(F.when(F.col("_status") == m, F.col("_at"))).alias(m) for m in MILESTONES])
    return waybill.select("stt_id", "stt_no").join(first, "stt_id", "left").groupBy("stt_no").agg(*[F.min(m).alias(m) for m in MILESTONES])


def milestone_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The milestone table that the SLA mart reads, rebuilt from the whole scan history."""
    t = Tables(spark, root)
    return milestones_of(t.waybill, t.piece_history_raw)


def hub_transit_times(spark: SparkSession, root: str) -> DataFrame:
    """Travel times between consecutive hubs of all pieces, per pair of hubs.

    One shuffle by piece serves repeats, order and the count per piece; hub
    pairs are aggregated before they are shuffled.
    """
    place, at = F.col("history_location"), strict_cast(F.col("history_created_at"), "timestamp")
    scans = Tables(spark, root).piece_history_raw.select("stt_piece_id", at.alias("at"), place.alias("to_hub"))
    scans = scans.filter(F.col("at").isNotNull() & (F.trim("to_hub") != "")).repartition("stt_piece_id").distinct()
    order = W.partitionBy("stt_piece_id").orderBy("at", "to_hub")
    legs = scans.withColumns({"from_hub": F.lag("to_hub").over(order), "_left": F.lag("at").over(order)}).filter(F.col("from_hub") != F.col("to_hub"))
    # Whole microseconds: their sum does not depend on the order of rows.
    pieces = legs.withColumn("taken", F.timestamp_diff("MICROSECOND", F.col("_left"), F.col("at"))).groupBy("stt_piece_id", "from_hub", "to_hub").agg(
        F.count(F.lit(1)).alias("n"), F.sum("taken").alias("taken"), F.max("taken").alias("longest")
    )
    return pieces.groupBy("from_hub", "to_hub").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("pieces"), (F.sum("taken") / F.lit(3.6e9) / F.sum("n")).alias("mean_hours"), (F.max("longest") / F.lit(3.6e9)).alias("max_hours")
    )


def cargo_summary(waybill: DataFrame, cargo_leg: DataFrame) -> DataFrame:
    """One row per waybill number with its linehaul legs in order of creation (unknown times last, ties by id)."""
    legs = cargo_leg.dropDuplicates(["leg_id"])
    leg = F.struct(
        F.col("cargo_created_at").isNull().alias("unknown"), F.col("cargo_created_at").alias("created"), "leg_id", F.col("cargo_no").alias("no"),
        F.col("cargo_type").alias("type"), F.col("cargo_origin").alias("origin"), F.col("cargo_destination").alias("destination"), F.col("cargo_arrived_at").alias("arrived"),
    )
    own = waybill.select("stt_id", "stt_no").join(legs, "stt_id", "left")
    own = own.groupBy("stt_no").agg(F.array_sort(F.collect_list(F.when(F.col("leg_id").isNotNull(), leg))).alias("l"))
    first, last = F.get("l", F.lit(0)), F.get("l", F.size("l") - 1)
    modes = F.filter(F.col("l.type"), lambda x: x.isNotNull())
    return own.select(
        "stt_no",
        F.size("l").cast("bigint").alias("legs"),
        first["no"].alias("first_cargo"),
        first["created"].alias("first_cargo_created"),
        first["type"].alias("first_cargo_type"),
        last["no"].alias("last_cargo"),
        last["arrived"].alias("last_cargo_arr"),
        last["type"].alias("last_cargo_type"),
        F.when(F.size(modes) > 0, F.array_join(modes, "-")).alias("modes"),
        F.concat(first["origin"], F.lit("-"), F.array_join(F.col("l.destination"), "-")).alias("route"),
    )


def waybill_cargo(spark: SparkSession, root: str) -> DataFrame:
    """First and last cargo, modes, route and last arrival of every waybill number."""
    t = Tables(spark, root)
    return cargo_summary(t.waybill, t.cargo_leg)
