"""The linehaul network: parcels waiting at each hub, and the fastest routes between cities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.functions.logistics import CLOSED_STATUSES
from parcelmart.operators.clean import strict_cast
from parcelmart.plans.logistics import DEFAULT_AS_OF
from parcelmart.session import reliable_checkpoint_dir
from parcelmart.sources.tables import Tables

#: First day of the backlog report.
BACKLOG_START = "2021-09-01"
#: Nanoseconds in an hour; route times are added as whole nanoseconds, so the order of lanes can't change a sum.
HOUR_NS = 3.6e12


def backlog_of(scans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pieces at each ``history_location`` at the end of every day from ``first`` to ``last``.

    A piece lies where its latest scan was until the day of its next scan, and
    nowhere after a closing status.  Each stay adds one row for its first and
    one for its last day, and running totals per hub fill the days between, so
    the work does not grow with the length of the stays.
    """
    at, place = strict_cast(F.col("history_created_at"), "timestamp"), F.col("history_location")
    scans = scans.select("stt_piece_id", at.alias("at"), place.alias("hub"), F.col("history_status").alias("status"))
    scans = scans.filter(F.col("at").isNotNull() & (F.trim("hub") != ""))
    daily = scans.groupBy("stt_piece_id", D.local_date("at").alias("since")).agg(F.max(F.struct("at", "hub", "status")).alias("scan"))
    following = F.lead("since").over(W.partitionBy("stt_piece_id").orderBy("since"))
    stays = daily.withColumn("until", F.least(F.date_sub(following, 1), D.date_lit(last)))
    closed = F.coalesce(F.col("scan.status").isin(*CLOSED_STATUSES), F.lit(False))
    stays = stays.filter(~closed & (F.col("since") <= F.col("until")) & (F.col("until") >= D.date_lit(first)))

    came = F.struct(F.greatest("since", D.date_lit(first)).alias("day"), F.lit(1).alias("came"), F.lit(0).alias("left"),
                    (F.col("since") >= D.date_lit(first)).cast("int").alias("fresh"), F.lit(None).cast("date").alias("since"))
    left = F.struct(F.col("until").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("left"), F.lit(0).alias("fresh"), F.col("since"))
    changes = stays.select(F.col("scan.hub").alias("hub"), F.inline(F.array(came, left))).groupBy("hub", "day").agg(
        F.sum("came").alias("came"), F.sum("left").alias("left"), F.sum("fresh").alias("fresh"), F.min("since").alias("since")
    )
    calendar = changes.select("hub").distinct().select("hub", F.explode(F.sequence(D.date_lit(first), D.date_lit(last))).alias("day"))
    by_day = W.partitionBy("hub").orderBy("day")
    gone = F.coalesce(F.sum("left").over(by_day.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    pieces = F.coalesce(F.sum("came").over(by_day.rowsBetween(W.unboundedPreceding, 0)), F.lit(0)) - gone
    # The earliest scan among the stays that end today or later began by today, if any piece lies here.
    oldest = F.min("since").over(by_day.rowsBetween(0, W.unboundedFollowing))
    totals = calendar.join(changes, ["hub", "day"], "left").select("hub", "day", "fresh", pieces.alias("pieces"), oldest.alias("oldest"))
    return totals.filter(F.col("pieces") > 0).select(
        F.col("hub").alias("history_location"), "day", "pieces",
        (F.col("pieces") - F.coalesce("fresh", F.lit(0))).alias("idle"),
        F.datediff("day", "oldest").alias("oldest_days"),
    )


def hub_backlog(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, start: str = BACKLOG_START) -> DataFrame:
    """Parcels lying at each hub at the end of every day before ``as_of``, to plan staff and trucks."""
    return backlog_of(Tables(spark, root).piece_history_raw, D.as_date(start), D.local_today(as_of) - dt.timedelta(days=1))


def lane_times(cargo_leg: DataFrame) -> DataFrame:
    """Mean travel time ``ns`` of every direct lane ``(origin, destination)``; copies of a leg count once."""
    taken = F.timestamp_diff("MICROSECOND", F.col("cargo_created_at"), F.col("cargo_arrived_at"))
    legs = cargo_leg.select("leg_id", F.col("cargo_origin").alias("origin"), F.col("cargo_destination").alias("destination"), taken.alias("us"))
    legs = legs.filter((F.col("us") >= 0) & (F.col("origin") != F.col("destination"))).dropDuplicates(["leg_id"])
    return legs.groupBy("origin", "destination").agg(F.round(F.sum("us") * F.lit(1000.0) / F.count(F.lit(1))).cast("bigint").alias("ns"))


def shortest_routes(lanes: DataFrame) -> DataFrame:
    """The fastest route between every two cities that lanes connect: ``origin, destination, ns, lanes, tail``.

    Every pass joins the best routes so far end to end, which doubles the
    number of lanes they may have, until a pass improves none.  ``tail`` lists
    the cities after the origin, each behind a ``-``.  Of equally fast routes
    the one with the fewest lanes stays, so none visits a city twice.
    """
    reliable_checkpoint_dir(lanes.sparkSession)
    best = lanes.select("origin", "destination", F.struct("ns", F.lit(1).alias("lanes"), F.concat(F.lit("-"), "destination").alias("tail")).alias("way"))
    before = None
    while True:
        best = best.checkpoint(eager=True)
        # Pairs are only added and times only fall, so equal totals mean that nothing changed.
        totals = best.agg(F.count(F.lit(1)), F.sum(F.col("way.ns").cast("decimal(38,0)"))).first()
        if totals == before:
            return best.select("origin", "destination", "way.*")
        before = totals
        onward = best.select(F.col("origin").alias("via"), F.col("destination").alias("end"), F.col("way").alias("onward"))
        longer = best.join(onward, (F.col("destination") == F.col("via")) & (F.col("origin") != F.col("end"))).select(
            "origin", F.col("end").alias("destination"),
            F.struct(
                (F.col("way.ns") + F.col("onward.ns")).alias("ns"),
                (F.col("way.lanes") + F.col("onward.lanes")).alias("lanes"),
                F.concat("way.tail", "onward.tail").alias("tail"),
            ).alias("way"),
        )
        best = best.unionByName(longer).groupBy("origin", "destination").agg(F.min("way").alias("way"))


def fastest_cargo_routes(spark: SparkSession, root: str) -> DataFrame:
    """Fastest linehaul route between every two cities over any number of transfers, beside the direct lane."""
    lanes = lane_times(Tables(spark, root).cargo_leg)
    direct = lanes.withColumnRenamed("ns", "direct")
    return shortest_routes(lanes).join(direct, ["origin", "destination"], "left").select(
        "origin", "destination",
        (F.col("ns") / F.lit(HOUR_NS)).alias("hours"),
        (F.col("direct") / F.lit(HOUR_NS)).alias("direct_hours"),
        F.concat("origin", "tail").alias("route"),
    )
