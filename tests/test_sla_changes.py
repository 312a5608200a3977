"""Stored SLA tables that follow their inputs, and the causes of late deliveries."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from parcelmart.plans import logistics, sla_changes
from parcelmart.sources.keyed import KeyedTable
from parcelmart.sources.tables import Tables

ROWS = lambda df: sorted(map(str, df.collect()))


@pytest.fixture
def root(data_root, tmp_path):
    """A copy of small tables that a test may change."""
    return shutil.copytree(os.path.join(data_root, "sf0.001"), tmp_path / "tables", copy_function=shutil.copyfile)


def change(spark, root, name, make):
    """Replace one table by what ``make`` turns it into."""
    path = os.path.join(root, f"{name}.parquet")
    make(spark.read.parquet(path)).toPandas()  # fails early, before the table goes
    rows = make(spark.read.parquet(path)).toArrow()
    import pyarrow.parquet as pq

    pq.write_table(rows, path)


def test_mart_computes_only_what_changed(spark, root, tmp_path):
    root, path = str(root), str(tmp_path / "mart")
    full = lambda: ROWS(logistics.sla_mart(spark, root))
    own = lambda table: ROWS(table.read().drop("inputs").select(*logistics.sla_mart(spark, root).columns))
    table, changed = sla_changes.refresh_sla_mart(spark, root, path, folders=8)
    assert own(table) == full() and changed.count() == table.read().select("stt_no").distinct().count()
    table, changed = sla_changes.refresh_sla_mart(spark, root, path)
    assert own(table) == full() and changed.count() == 0

    a, b, c = (r.stt_no for r in table.read().where("cargo_legs > 0 and bkd is not null").select("stt_no").distinct().orderBy("stt_no").limit(3).collect())
    change(spark, root, "waybill", lambda df: df.withColumn("last_status", F.when(F.col("stt_no") == a, "XYZ").otherwise(F.col("last_status"))))
    change(spark, root, "milestone", lambda df: df.withColumn("bkd", F.when(F.col("stt_no") != b, F.col("bkd"))))
    ids = [r.stt_id for r in Tables(spark, root).waybill.where(F.col("stt_no") == c).collect()]
    change(spark, root, "cargo_leg", lambda df: df.where(~F.col("stt_id").isin(ids)))
    table, changed = sla_changes.refresh_sla_mart(spark, root, path)
    assert {r.stt_no for r in changed.collect()} == {a, b, c}
    assert own(table) == full()


def test_lookup_changes_reach_only_their_waybills(spark, root, tmp_path):
    root, path = str(root), str(tmp_path / "mart")
    table, _ = sla_changes.refresh_sla_mart(spark, root, path, folders=8)
    name = table.read().where("origin_district is not null").first().origin_district
    change(spark, root, "district", lambda df: df.withColumn("sla_origin", F.when(F.col("district_name") == name, 77).otherwise(F.col("sla_origin"))))
    expected = {r.stt_no for r in table.read().where(F.col("origin_district") == name).collect()}
    table, changed = sla_changes.refresh_sla_mart(spark, root, path)
    assert {r.stt_no for r in changed.collect()} == expected
    assert ROWS(table.read().drop("inputs")) == ROWS(logistics.sla_mart(spark, root).select(*table.read().drop("inputs").columns))


def test_cargo_adds_no_rows_to_the_mart(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    bookings = logistics.mart_bookings(t).distinct()
    mart = logistics.with_journeys(bookings, t.waybill, t.milestone.limit(0), t.cargo_leg)
    assert mart.count() == bookings.count()
    assert {"first_cargo", "last_cargo_arr", "cargo_route", "route"} <= set(mart.columns) and mart.where("cargo_legs > 0").count() > 0


def test_stored_sla_values_equal_a_full_run_after_the_refresh(spark, root, tmp_path):
    root = str(root)
    table = KeyedTable.create(sla_changes.sla_values(spark, root), str(tmp_path / "sla"), "stt_id", folders=8)
    table = sla_changes.refresh_sla_values(spark, root, table)
    synced = sla_changes.with_tracked_status(Tables(spark, root).waybill, Tables(spark, root).tracking_recheck).drop("changed")
    change(spark, root, "waybill", lambda _: synced)
    assert ROWS(table.read()) == ROWS(sla_changes.sla_values(spark, root))
    assert sla_changes.sla_refresh(spark, root).count() == 0


def made_tables(spark, folder, tables):
    """Write small made-up tables: name to (schema, rows)."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_late_deliveries_are_blamed_on_their_slowest_leg(spark, tmp_path):
    at = lambda day: datetime.datetime(2021, 10, day, 12)
    # Promise: one day.  Booked on the 1st; delivered on the given day (None: still open).
    delivered = {1: ("A", "B", 2), 2: ("A", "B", 2), 3: ("A", "B", 9), 4: ("C", "D", 7), 5: ("A", None, 6), 6: ("A", "B", 8), 7: ("A", "B", None)}
    waybill = [(i, f"n{i}", None, None, "REGPACK", o, d, "x", "y", at(1), at(day) if day else None, "POD" if day else "DEL", "me") for i, (o, d, day) in delivered.items()]
    # Days on which the parcel reached its first hub and the last one.
    scans = {1: (1, 2), 2: (1, 1), 3: (2, 8), 4: (1, 1), 5: (4, 5), 6: None}
    pieces = [("1", str(i), "BKD", "2021-10-01 12:00:00") for i in delivered] + [("1", str(i), "POD", f"2021-10-0{day} 12:00:00") for i, (_, _, day) in delivered.items() if day and i != 6]
    for i, days in scans.items():
        pieces += [("1", str(i), status, f"2021-10-0{day} 12:00:00") for status, day in zip(("STI", "STI-DEST"), days or (), strict=False)]
    root = made_tables(spark, tmp_path, {
        "waybill": ("stt_id long, stt_no string, source string, client_code string, product string, origin string, destination string, origin_district string, destination_district string, stt_booked_at timestamp_ntz, stt_pod_date timestamp_ntz, last_status string, created_name string", waybill),
        "corporate_sla": ("code_customer string, nama_customer string, sla_edit string", []),
        "district": ("district_name string, sla_origin int, sla_destination int", [("x", 1, 5), ("x", 0, 5)]),
        "lane_estimate": ("estimate_sla_type string, estimate_sla_origin string, estimate_sla_destination string, estimate_sla_product string, estimate_sla string", []),
        "piece_history_raw": ("stt_piece_id string, stt_id string, history_status string, history_created_at string", pieces),
        "cargo_leg": ("leg_id long, stt_id long, cargo_no string, cargo_type string, cargo_origin string, cargo_destination string, cargo_created_at timestamp_ntz, cargo_arrived_at timestamp_ntz", [(1, 3, "c", "TRUCK", "A", "B", at(2), at(8))]),
    })
    found = {r.stt_id: tuple(r)[2:] for r in sla_changes.late_delivery_causes(spark, root).collect()}
    # Usual days from A to B, and of all deliveries on time: 0, 0.5 and 0.5.
    assert found == {
        3: (1, 8, "middle_mile", 5.5, "TRUCK", "A-B"),
        4: (1, 6, "last_mile", 5.5, None, None),
        5: (1, 5, "first_mile", 3.0, None, None),
        6: (1, 7, None, None, None, None),
    }
