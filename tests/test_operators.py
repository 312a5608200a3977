"""Keyed maintenance, latest-row selection, pivots and ledger laws on small rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelmart.operators.merge import replace_by_key, update_from
from parcelmart.plans.ledger import WIDE_TYPES, latest_entries, refresh_latest_table, wide_amounts

T0 = dt.datetime(2021, 11, 14, 10, 0)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_replace_by_key_keeps_null_keys_and_deletes_all_copies(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old2"), (2, "old"), (None, "old")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (None, "new")], "k int, v string")
    out = replace_by_key(target, batch, "k")
    assert rows(out, "k", "v") == sorted([(2, "old"), (None, "old"), (1, "new"), (None, "new")], key=repr)


def test_replace_by_key_is_idempotent_for_non_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    batch = spark.createDataFrame([(2, "x"), (4, "y")], "k int, v string")
    once = replace_by_key(target, batch, "k")
    twice = replace_by_key(once, batch, "k")
    assert rows(once, "k", "v") == rows(twice, "k", "v")


def test_update_from_overwrites_even_with_null(spark):
    target = spark.createDataFrame([("P1", "old"), ("P2", "old"), ("P3", "old")], "code string, phone string")
    source = spark.createDataFrame([("P1", "081"), ("P1", "089"), ("P2", None)], "poscode string, contact string")
    out = update_from(target, source, {"code": "poscode"}, {"phone": "contact"})
    assert rows(out, "code", "phone") == sorted([("P1", "089"), ("P2", None), ("P3", "old")], key=repr)


LEDGER = "pg_trx_id bigint, pg_trx_stt_no string, pg_trx_type string, pg_trx_amount decimal(18,2), pg_trx_activity string, pg_trx_created_at timestamp_ntz"


def ledger(spark):
    d = Decimal
    return spark.createDataFrame([
        (1, "W1", "booking", d("10.00"), "debit", T0),
        (2, "W1", "booking", d("30.00"), "debit", T0),
        (3, "W1", "cod_fee", d("5.00"), "credit", T0 - dt.timedelta(days=3)),
        (4, "W2", "booking", d("7.00"), "DEBIT", T0 - dt.timedelta(days=5)),
        (5, "W2", "Booking", None, "credit", T0 - dt.timedelta(days=5)),
        (6, "", "top_up_manual", d("100.00"), "credit", T0 + dt.timedelta(hours=1)),
        (7, None, "withdraw", d("1.00"), "debit", T0),
        (8, "W3", "comission", d("2.00"), "refund", T0 + dt.timedelta(hours=2)),
        (9, "W3", "booking_comission", d("2.00"), None, T0 + dt.timedelta(hours=2)),
    ], LEDGER)


def test_incremental_refresh_equals_full_recompute(spark):
    led = ledger(spark)
    before = led.filter(F.col("pg_trx_created_at") < F.lit("2021-11-14 00:00:00").cast("timestamp_ntz"))
    target = latest_entries(before)
    refreshed = refresh_latest_table(target, led, "2021-11-14 00:00:00")
    cols = ["pg_trx_stt_no", "pg_trx_type", "pg_trx_amount", "pg_trx_activity", "pg_trx_created_at"]
    assert rows(refreshed, *cols) == rows(latest_entries(led), *cols)


def test_wide_amounts_sum_equals_signed_amount_of_known_types(spark):
    latest = latest_entries(ledger(spark))
    wide = wide_amounts(latest.select("*"))
    total = sum((F.col(t) for t in WIDE_TYPES[1:]), F.col(WIDE_TYPES[0]))
    j = wide.withColumn("_total", total)
    signed = latest.select(
        "pg_trx_stt_no", "pg_trx_created_at",
        F.when(F.col("pg_trx_type").isin(*WIDE_TYPES),
               F.when(F.col("pg_trx_activity") == "debit", F.col("pg_trx_amount"))
               .when(F.col("pg_trx_activity") == "credit", -F.col("pg_trx_amount"))
               .otherwise(F.lit(0))).otherwise(F.lit(0)).alias("_total"),
    )
    assert rows(j, "pg_trx_stt_no", "pg_trx_created_at", "_total") == rows(signed, "pg_trx_stt_no", "pg_trx_created_at", "_total")
