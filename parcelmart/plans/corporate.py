"""Corporate clients: one-day agreements and the monthly SLA scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.functions.text import third_char_digit
from parcelmart.plans.logistics import (
    CORPORATE_SOURCE,
    DEFAULT_AS_OF,
    with_agreed_product,
    with_promised_days,
    with_sla_outcome,
    without_test_bookings,
)
from parcelmart.sources.tables import Tables


def onepack_override(spark: SparkSession, root: str) -> DataFrame:
    """Product of each waybill after corporate one-day agreements, beside the booked product."""
    t = Tables(spark, root)
    w = t.waybill.select("stt_id", "stt_no", "source", "client_code", "product")
    return with_agreed_product(w, t.corporate_sla).select("stt_id", "stt_no", "booked_product", "product")


def greatest_promises(district: DataFrame, lane_estimate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both lookups with one row per key: the one that promises the most days."""
    days = lambda c: F.max(F.coalesce(F.col(c), F.lit(0))).alias(c)
    lane = ("estimate_sla_type", "estimate_sla_origin", "estimate_sla_destination", "estimate_sla_product")
    longest = F.max_by("estimate_sla", F.coalesce(third_char_digit("estimate_sla"), F.lit(0))).alias("estimate_sla")
    return district.groupBy("district_name").agg(days("sla_origin"), days("sla_destination")), lane_estimate.groupBy(*lane).agg(longest)


def corporate_sla_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shipments and SLA verdicts per booking month and corporate client.

    Each waybill counts once, judged by its greatest promise and by the product
    that the client's agreement grants.
    """
    t = Tables(spark, root)
    w = without_test_bookings(t.waybill).filter((F.col("source") == CORPORATE_SOURCE) & F.col("client_code").isNotNull())
    w = w.select(
        "source", "client_code", "product", "origin", "destination", "origin_district", "destination_district",
        "stt_booked_at", "stt_pod_date", "last_status",
    )
    rows = with_promised_days(with_agreed_product(w, t.corporate_sla), *greatest_promises(t.district, t.lane_estimate))
    verdict = lambda text: F.count_if(F.col("on_process") == text)
    report = with_sla_outcome(rows, as_of).groupBy(D.month_label("stt_booked_at").alias("month"), "client_code").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("product") == "ONEPACK").alias("onepack"),
        verdict("Meet SLA").alias("meet"),
        verdict("Late SLA").alias("late"),
        verdict("ON PROCESS Meet SLA").alias("open_meet"),
        verdict("ON PROCESS Late SLA").alias("open_late"),
    )
    closed = F.col("meet") + F.col("late")
    return report.withColumn("meet_rate", F.when(closed > 0, F.col("meet") / closed))
