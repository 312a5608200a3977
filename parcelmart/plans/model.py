"""Learned delivery-days estimate from delivered waybills.

The label is the calendar days from booking to proof of delivery, known for
delivered waybills.  On the carrier's tables the delivery time barely depends
on the lane or product; what it does depend on is the booking's age, because a
recent booking can only have been delivered quickly so far.  The model is
therefore the conditional median of the label per booking-age bucket, the
predictor that minimises absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.plans.logistics import DEFAULT_AS_OF
from parcelmart.sources.tables import Tables

#: Waybills with ``stt_id % HOLDOUT_MOD == 0`` are held out of training.
HOLDOUT_MOD = 10


def booking_ages(waybill: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``stt_id``, the booking's age in days at ``as_of``, and the delivery days (``label``) where known."""
    age = F.timestamp_diff("SECOND", F.col("stt_booked_at"), D.ts_lit(as_of)).cast("double") / F.lit(86400.0)
    return waybill.select("stt_id", age.alias("age_days"), D.day_diff("stt_booked_at", "stt_pod_date").cast("double").alias("label"))


#: Booking-age bucket edges in days: dense over the first days, where a recent
#: booking can only have been delivered quickly so far, sparse afterwards.
AGE_EDGES = (0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 7.0, 10.0, 15.0, 20.0, 30.0, 60.0)


def fit_delivery_model(train: DataFrame, edges: tuple[float, ...] = AGE_EDGES):
    """Fit a conditional-median model: median delivery days per booking-age bucket.

    Absolute error is minimised by the conditional median, so the model is the
    median label of each bucket, computed as grouped aggregates.
    """
    edges = sorted(edges)
    medians = (
        train.withColumn("_bucket", _bucket(F.col("age_days"), edges))
        .groupBy("_bucket")
        .agg(F.percentile_approx("label", 0.5, 10000).cast("double").alias("_median"))
    )
    overall = train.agg(F.percentile_approx("label", 0.5, 10000).cast("double").alias("m")).first()["m"]
    return edges, medians, overall


def _bucket(col, edges: list[float]):
    """Index of the age bucket of ``col`` given sorted inner ``edges``."""
    out = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        out = F.when(col < F.lit(edges[i]), F.lit(i)).otherwise(out)
    return out


def predict_delivery_days(waybill: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``(stt_id, predicted_days)`` for every waybill; trained on delivered, non-holdout rows."""
    feats = booking_ages(waybill, as_of)
    train = feats.filter(F.col("label").isNotNull() & (F.col("stt_id") % F.lit(HOLDOUT_MOD) != F.lit(0)))
    edges, medians, overall = fit_delivery_model(train)
    scored = feats.withColumn("_bucket", _bucket(F.col("age_days"), edges)).join(F.broadcast(medians), "_bucket", "left")
    pred = F.coalesce(F.col("_median"), F.lit(overall if overall is not None else 0.0))
    return scored.select("stt_id", F.greatest(pred, F.lit(0.0)).alias("predicted_days"))


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn delivery days from delivered waybills and predict them for every waybill."""
    return predict_delivery_days(Tables(spark, root).waybill)
