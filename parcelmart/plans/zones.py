"""Completing the zone map: the closest known address for every delivery address without a zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.plans.logistics import with_zone
from parcelmart.sources.tables import Tables

#: Markers that say nothing about where an address is.
ADDRESS_MARKERS = r"\((P|PL|V)\)"


def plain_address(address: Column | str) -> Column:
    """Upper case, without markers, needless spaces and empty parts: ``' Kota  Baru (P),,Jawa'`` is ``KOTA BARU,JAWA``."""
    text = F.regexp_replace(F.upper(address), ADDRESS_MARKERS, "")
    parts = F.transform(F.split(text, ","), lambda p: F.trim(F.regexp_replace(p, " +", " ")))
    return F.array_join(F.filter(parts, lambda p: p != ""), ",")


def suggestions_of(waybill: DataFrame, zone_map: DataFrame) -> DataFrame:
    """The most similar mapped address of the same city for every address that no zone rule matches.

    Waybills shrink to their distinct addresses first.  An address meets only
    the zone rows of its own city, and only the closest one leaves each task.
    """
    key = ["fwd_area_dest", "destination"]
    areas = waybill.filter(F.col("fwd_area_dest").isNotNull() & F.col("destination").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("waybills"))
    unzoned = with_zone(areas, zone_map).groupBy(*key, "waybills").agg(F.bool_and(F.col("zone") == "Undefined").alias("unzoned")).filter("unzoned")
    unzoned = unzoned.select(*key, "waybills", plain_address("fwd_area_dest").alias("plain")).filter(F.col("plain") != "")
    known = zone_map.filter(F.col("update_zona_oktober").isNotNull()).select(
        F.col("threelc").alias("city"), "mapping_city", F.col("update_zona_oktober").alias("zone"), plain_address("mapping_city").alias("known")
    ).distinct()
    pairs = unzoned.join(known, F.col("destination") == F.col("city"))
    candidate = F.struct(F.levenshtein("plain", "known").alias("distance"), "mapping_city", "zone")
    best = pairs.groupBy(*key, "waybills").agg(F.min(candidate).alias("best"))
    return best.select(*key, "best.mapping_city", "best.zone", "best.distance", "waybills")


def zone_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggested zone for every delivery address that has none."""
    t = Tables(spark, root)
    return suggestions_of(t.waybill, t.zone_map)
