"""Payment-gateway ledger marts.

The ledger is an append-only event table (one row per money movement).  The
marts keep, per waybill and payment type, the latest entries; spread or pivot
their signed amounts into one column per payment type; and total the ledger for
finance reconciliation.

Incremental runs only recompute waybills touched by the newest batch: the
touched keys are a semi-join filter on the whole history, so a run's cost
follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.functions.dates import month_label, ts_lit
from parcelmart.functions.logistics import CANCELLED_STATUSES
from parcelmart.functions.money import signed_amount, signed_amount_debit_or_negative
from parcelmart.operators.merge import replace_by_key
from parcelmart.operators.reshape import latest_per_key, max_row_per_key, pivot_mean
from parcelmart.sources.tables import Tables

#: Start of the newest ledger batch in the default run.
DEFAULT_DELTA_FROM = "2021-11-14 00:00:00"

LEDGER_COLUMNS = ("pg_trx_stt_no", "pg_trx_type", "pg_trx_amount", "pg_trx_activity", "pg_trx_created_at")
MONEY = "decimal(18,2)"

#: Payment types of the wide report, in its column order.  Both the ``comission``
#: and ``commission`` spellings occur in the ledger and are separate types.
WIDE_TYPES = (
    "booking",
    "booking_cancel",
    "booking_commission",
    "booking_commission_cancel",
    "cod_fee",
    "insurance_booking_cancel",
    "insurance_commission",
    "insurance_commission_cancel",
    "booking_adjustment",
    "booking_adjustment_penalty",
    "booking_cancel_penalty",
    "booking_comission",
    "booking_comission_adjustment",
    "booking_comission_cancel",
    "booking_comission_revert",
    "booking_revert",
    "cod_earning",
    "discount_booking_shipment_favourite",
    "insurance_comission",
    "insurance_comission_adjustment",
    "insurance_comission_cancel",
    "insurance_comission_revert",
    "stt_add_adjustment_saldo",
    "stt_deduct_adjustment_saldo",
    "top_up_manual",
    "top_up_shipment_favourite",
    "withdraw",
)

#: Payment types of the per-waybill pivot, in its column order.
PIVOT_TYPES = (
    "booking",
    "booking_adjustment",
    "booking_adjustment_penalty",
    "booking_cancel",
    "booking_cancel_penalty",
    "booking_comission",
    "booking_comission_adjustment",
    "booking_comission_cancel",
    "booking_comission_revert",
    "booking_revert",
    "cod_earning",
    "cod_fee",
    "discount_booking_shipment_favourite",
    "insurance_booking_cancel",
    "insurance_comission",
    "insurance_comission_adjustment",
    "insurance_comission_cancel",
    "insurance_comission_revert",
    "stt_add_adjustment_saldo",
    "stt_deduct_adjustment_saldo",
    "top_up_manual",
    "top_up_shipment_favourite",
    "withdraw",
)


def touched_waybills(ledger: DataFrame, delta_from: str) -> DataFrame:
    """Distinct non-NULL waybill numbers of the entries at or after ``delta_from``."""
    batch = ledger.filter(F.col("pg_trx_created_at") >= ts_lit(delta_from))
    return batch.select("pg_trx_stt_no").filter(F.col("pg_trx_stt_no").isNotNull()).distinct()


def latest_entries(ledger: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Entries at the latest time of each (waybill, type); ties and repeats all stay.

    With ``touched``, only those waybills are recomputed (whole history, any date).
    """
    hist = ledger.select(*LEDGER_COLUMNS)
    if touched is not None:
        hist = hist.join(touched, "pg_trx_stt_no", "left_semi")
    return latest_per_key(hist, ["pg_trx_stt_no", "pg_trx_type"], "pg_trx_created_at").select(*LEDGER_COLUMNS)


def payment_latest_batch(ledger: DataFrame, delta_from: str = DEFAULT_DELTA_FROM) -> tuple[DataFrame, DataFrame]:
    """(latest entries of the touched waybills, the touched waybills)."""
    touched = touched_waybills(ledger, delta_from)
    return latest_entries(ledger, touched), touched


def refresh_latest_table(target: DataFrame, ledger: DataFrame, delta_from: str = DEFAULT_DELTA_FROM) -> DataFrame:
    """The latest-entry table after a run: touched waybills' old rows go, new rows come.

    A touched waybill loses its old rows even when it gets no new ones.
    """
    batch, touched = payment_latest_batch(ledger, delta_from)
    return replace_by_key(target, batch, "pg_trx_stt_no", delete_keys=touched)


def payment_latest(spark: SparkSession, root: str, delta_from: str = DEFAULT_DELTA_FROM) -> DataFrame:
    """Latest ledger entries per waybill and type for waybills touched since ``delta_from``."""
    return payment_latest_batch(Tables(spark, root).ledger_entry, delta_from)[0]


def wide_amounts(latest: DataFrame) -> DataFrame:
    """One row per entry; its signed amount in its type's column, 0 elsewhere."""
    signed = signed_amount("pg_trx_amount", "pg_trx_activity", MONEY)
    zero = F.lit(0).cast(MONEY)
    cols = [F.when(F.col("pg_trx_type") == F.lit(t), signed).otherwise(zero).alias(t) for t in WIDE_TYPES]
    return latest.select("pg_trx_stt_no", "pg_trx_created_at", *cols)


def payment_wide(spark: SparkSession, root: str, delta_from: str = DEFAULT_DELTA_FROM) -> DataFrame:
    """Signed amounts of the latest entries spread over the 27 type columns.

    The result replaces the wide table by waybill
    (:func:`parcelmart.operators.merge.replace_by_key` on ``pg_trx_stt_no``).
    """
    return wide_amounts(payment_latest(spark, root, delta_from))


def pivot_amounts(latest: DataFrame) -> DataFrame:
    """One row per waybill: mean signed amount per pivot type (debit positive, else negative)."""
    signed = signed_amount_debit_or_negative("pg_trx_amount", "pg_trx_activity")
    out = pivot_mean(latest, "pg_trx_stt_no", "pg_trx_type", signed, PIVOT_TYPES)
    return out.select("pg_trx_stt_no", *PIVOT_TYPES)


def payment_pivot(spark: SparkSession, root: str, delta_from: str = DEFAULT_DELTA_FROM) -> DataFrame:
    """Per-waybill pivot of the latest-entry export."""
    return pivot_amounts(payment_latest(spark, root, delta_from))


def waybill_net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Net signed amount, entry count and first/last entry time per waybill over all history."""
    led = Tables(spark, root).ledger_entry.filter(F.col("pg_trx_stt_no").isNotNull())
    signed = F.coalesce(signed_amount("pg_trx_amount", "pg_trx_activity", MONEY), F.lit(0).cast(MONEY))
    return led.groupBy("pg_trx_stt_no").agg(
        F.sum(signed).cast("decimal(28,2)").alias("net_amount"),
        F.count(F.lit(1)).alias("entries"),
        F.min("pg_trx_created_at").alias("first_at"),
        F.max("pg_trx_created_at").alias("last_at"),
    )


def ledger_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Entries, summed amount and NULL-amount count per UTC day, payment type and activity."""
    led = Tables(spark, root).ledger_entry
    return led.groupBy(
        F.to_date("pg_trx_created_at").alias("day"), "pg_trx_type", "pg_trx_activity"
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("pg_trx_amount").cast("decimal(28,2)").alias("amount"),
        F.count_if(F.col("pg_trx_amount").isNull()).alias("null_amounts"),
    )


def ledger_orphan_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose non-NULL waybill number matches no waybill (exact text)."""
    t = Tables(spark, root)
    led = t.ledger_entry.filter(F.col("pg_trx_stt_no").isNotNull())
    known = t.waybill.select(F.col("stt_no").alias("pg_trx_stt_no"))
    return led.join(known, "pg_trx_stt_no", "left_anti").select(
        "pg_trx_id", "pg_trx_stt_no", "pg_trx_type", "pg_trx_amount", "pg_trx_activity", "pg_trx_created_at"
    )


def agent_accounts(ledger: DataFrame, waybill: DataFrame) -> DataFrame:
    """Commissions, other movements and balance per drop-off agent and month.

    Entries are summed per waybill number and month first, so the join with the
    numbers' current agents moves few rows and every number counts once.
    """
    kind, no = F.col("pg_trx_type"), F.col("pg_trx_stt_no")
    amount = F.coalesce(signed_amount("pg_trx_amount", "pg_trx_activity"), F.lit(0).cast(MONEY))
    is_commission = F.coalesce(kind.contains("comission") | kind.contains("commission"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    months = ledger.filter(no.isNotNull()).distinct().groupBy(no.alias("stt_no"), month_label("pg_trx_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_commission, amount).otherwise(zero)).alias("c"),
        F.sum(F.when(is_commission, zero).otherwise(amount)).alias("o"),
    )
    agents = max_row_per_key(waybill.select("stt_no", "stt_updated_at", "stt_id", "pos_code"), "stt_no", ["stt_updated_at", "stt_id"])
    total = lambda x: F.sum(x).cast("decimal(28,2)")
    return months.join(agents, "stt_no").groupBy("pos_code", "month").agg(
        F.count(F.lit(1)).alias("waybills"),
        F.sum("n").alias("entries"),
        total(F.col("c")).alias("commission"),
        total(F.col("o")).alias("other"),
        total(F.col("c") + F.col("o")).alias("balance"),
    )


def agent_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly account statement of every drop-off agent."""
    t = Tables(spark, root)
    return agent_accounts(t.ledger_entry, t.waybill)


#: Entries that charge or refund a booking.
CHARGE_TYPES = ("booking", "booking_adjustment", "booking_cancel", "booking_revert")


def charge_differences(waybill: DataFrame, ledger: DataFrame) -> DataFrame:
    """Waybill numbers whose charges differ from what is due, with both amounts.

    Entries loaded twice count once.  They are summed per number before they
    meet the numbers' current waybills.  A number whose booked amount is
    unknown stays, with an unknown difference.
    """
    amount = F.coalesce(signed_amount("pg_trx_amount", "pg_trx_activity"), F.lit(0).cast(MONEY))
    charges = ledger.filter(F.col("pg_trx_type").isin(*CHARGE_TYPES) & F.col("pg_trx_stt_no").isNotNull()).distinct()
    charges = charges.groupBy(F.col("pg_trx_stt_no").alias("stt_no")).agg(F.count_if(F.col("pg_trx_type") == "booking").alias("bookings"), F.sum(amount).alias("charged"))
    current = max_row_per_key(waybill.select("stt_no", "stt_updated_at", "stt_id", "pos_code", "last_status", "stt_total_amount"), "stt_no", ["stt_updated_at", "stt_id"])
    due = F.when(F.col("last_status").isin(*CANCELLED_STATUSES), F.lit(0).cast(MONEY)).otherwise(F.col("stt_total_amount"))
    rows = current.join(charges, "stt_no", "left").select(
        "stt_no", "pos_code", "last_status",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("charged", F.lit(0)).cast("decimal(28,2)").alias("charged"),
        due.cast(MONEY).alias("due"),
    ).withColumn("difference", (F.col("charged") - F.col("due")).cast("decimal(28,2)"))
    return rows.filter(F.col("difference").isNull() | (F.col("difference") != 0))


def booking_charge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Waybills charged twice, wrongly or not at all, and cancelled ones that were never refunded."""
    t = Tables(spark, root)
    return charge_differences(t.waybill, t.ledger_entry)
