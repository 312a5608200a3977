"""Jobs that write are run over the small tables, and what they wrote is read back."""

import os

import pytest
from pyspark.sql import functions as F

from parcelmart.plans import loads
from parcelmart.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def count(spark, path, sep=";"):
    return spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path).count()


@pytest.mark.parametrize("job, key, export", [
    (loads.load_stuck_shipments, "stt_no", True),
    (loads.load_payment_latest, "pg_trx_stt_no", True),
    (loads.load_pos_report, "stt_number", True),
    (loads.load_payment_wide, "pg_trx_stt_no", False),
    (loads.load_waybill_pieces, "stt_id", False),
    (loads.load_sla_mart, "stt_no", False),
])
def test_second_run_replaces_its_own_rows_and_keeps_others(spark, root, tmp_path, job, key, export):
    paths = lambda n: [str(tmp_path / f"table{n}"), *([str(tmp_path / f"export{n}")] if export else [])]
    first = job(spark, root, None, *paths(1))
    n = first.count()
    kind = first.schema[key].dataType
    other = first.limit(1).withColumn(key, F.lit("-1").cast(kind))
    second = job(spark, root, first.unionByName(other), *paths(2))
    unkeyed = first.filter(F.col(key).isNull()).count()
    assert n > 0 and second.count() == n + 1 + unkeyed
    if export:
        assert count(spark, paths(2)[1]) == second.count()


def test_exports_hold_every_row(spark, root, tmp_path):
    p = lambda name: str(tmp_path / name)
    loads.export_ticket_queue(spark, root, p("tickets"))
    loads.export_payment_pivot(spark, root, p("pivot"))
    loads.export_branch_master(spark, root, p("branches"))
    loads.export_booking_report(spark, root, [p("a"), p("b")])
    loads.export_tracking_backfill(spark, root, p("tracking"))
    loads.export_merged_booking_report(spark, root, p("merged"))
    folder = loads.export_delivery_report(spark, root, p("delivery"))
    assert count(spark, p("tickets")) == loads.logistics.stuck_ticket_queue(spark, root).count()
    assert count(spark, p("pivot")) == loads.ledger.payment_pivot(spark, root).count()
    assert count(spark, p("branches"), ",") == loads.reports.branch_master_ingest(spark, root).count()
    assert count(spark, p("a")) == count(spark, p("b")) == loads.reports.booking_report_ingest(spark, root).count()
    assert count(spark, p("merged")) == loads.reports.merge_booking_report_parts(spark, root).count() > 0
    assert count(spark, p("tracking")) == loads.tracking.tracking_backfill(spark, root).count()
    assert count(spark, folder) == loads.reports.delivery_report_ingest(spark, root).count()


def test_waybill_rewrites_keep_every_row(spark, root, tmp_path):
    w = Tables(spark, root).waybill
    phones = loads.load_clean_phones(spark, root, str(tmp_path / "w"), str(tmp_path / "phones"))
    synced = loads.sync_waybill_status(spark, root, str(tmp_path / "s"))
    assert phones.columns == synced.columns == w.columns
    assert phones.count() == synced.count() == count(spark, str(tmp_path / "phones")) == w.count()


def test_piece_history_splits_rows_between_table_and_quarantine(spark, root, tmp_path):
    table, bad = str(tmp_path / "t"), str(tmp_path / "q")
    loads.load_piece_history(spark, root, None, table, bad)
    assert spark.read.parquet(table).count() + spark.read.parquet(bad).count() == Tables(spark, root).piece_history_raw.count()
