"""Deadlines, stuck flags, zones, scan order, reconciliation and reported statuses on hand-made rows."""

import datetime as dt

from parcelmart.plans import logistics, reports

AS_OF = "2021-11-15 20:00:00"  # three o'clock on the 16th, local time


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 11, day, hour, minute)


def test_deadlines_count_boundaries_not_durations(spark):
    df = spark.createDataFrame(
        [("ONEPACK", at(15, 10), at(15, 18, 59), 5), ("REGPACK", at(14, 23, 59), at(15, 3, 59), 3), (None, at(14), at(14, 2), None)],
        "product string, stt_booked_at timestamp_ntz, stt_updated_at timestamp_ntz, sla_max int",
    )
    rows = logistics.with_status_deadlines(df, AS_OF).select("product", "status_params", "stt_sla_max", "eta_status", "eta_sla", "diff_status", "diff_sla")
    assert {r.product: tuple(r)[1:] for r in rows.collect()} == {
        "ONEPACK": (8, 1, at(16, 2, 59), at(16, 10), -1, 0),
        "REGPACK": (24, 3, at(16, 3, 59), at(17, 23, 59), 0, 1),
        None: (None, None, at(15, 2), None, -25, None),
    }


def test_stuck_flags_by_product_and_stage(spark):
    # product, stage, hours to the next scan, days to the delivery; stuck by scan, by delivery, altogether
    cases = [
        ("ONEPACK", "Last Mile", 0, 1, "yes", "no", "yes"),
        ("ONEPACK", "First Mile", 1, 0, "no", "yes", "no"),
        ("ONEPACK", "First Mile", None, None, "no", "no", "no"),
        ("REGPACK", "First Mile", 0, 1, "no", "yes", "yes"),
        ("REGPACK", "Linehaul", -1, 2, "yes", "no", "no"),
        ("REGPACK", "Last Mile", -1, 0, "yes", "yes", "yes"),
        ("REGPACK", "Last Mile", 0, 0, "no", "yes", "no"),
        ("REGPACK", "Last Mile", -1, 1, "yes", "no", "no"),
        ("REGPACK", "Finished", -9, -9, "yes", "no", "no"),
        (None, "First Mile", -9, -9, "no", "no", "no"),
    ]
    df = spark.createDataFrame(cases, "product string, stage string, diff_status bigint, diff_sla int, scan string, delivery string, final string")
    flag = {"yes": "FALSE", "no": "TRUE"}
    for r in logistics.with_stuck_flags(df).collect():
        assert (r.valid_status, r.valid_sla, r.valid_final) == (flag[r.scan], flag[r.delivery], flag[r.final]), r


def test_zone_by_full_address_then_by_district(spark):
    zone_map = spark.createDataFrame(
        [("A,S", "X", " R ", "near", "Z1"), ("B,S,R", "X", "k", "far", "Z2"), ("C,S,R", "X", "k", "far", "Z3"), ("C,S,R", "X", "k", "far", None)],
        "mapping_city string, threelc string, kab_kota string, update_ket_oktober string, update_zona_oktober string",
    )
    expected = {
        ("A(P), S, R", "X"): ("near", "Z1"),
        ("A(P), S, R", "X  "): ("near", "Z1"),
        ("S, R", "X"): ("far", "Z3"),
        ("A, S, Q", "X"): (None, "Undefined"),
        ("S, R", "Y"): (None, "Undefined"),
        (None, "X"): (None, "Undefined"),
    }
    rows = logistics.with_zone(spark.createDataFrame(list(expected), "fwd_area_dest string, destination string"), zone_map).collect()
    assert len(rows) == len(expected)
    assert {(r.fwd_area_dest, r.destination): (r.update_ket_oktober, r.zone) for r in rows} == expected


def test_reconciliation_keeps_missing_days_unknown(spark, tmp_path):
    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    store("waybill", [(at(10, 1), at(10, 9)), (at(10, 23), None), (at(12), None), (at(16), None)], "stt_booked_at timestamp_ntz, stt_pod_date timestamp_ntz")
    store("milestone", [(at(10), None), (at(11), None)], "bkd timestamp_ntz, pod timestamp_ntz")
    store("ledger_entry", [("booking", at(10)), ("booking", at(10)), ("cod_fee", at(12))], "pg_trx_type string, pg_trx_created_at timestamp_ntz")
    rows = [tuple(r) for r in logistics.reconcile_counts(spark, str(tmp_path), AS_OF).collect()]
    assert rows == [
        (dt.date(2021, 11, 12), 1, None, None, None, None, None, None, None),
        (dt.date(2021, 11, 10), 2, 1, 1, 1, None, None, 2, 0),
    ]


def test_latest_reported_status_over_all_reports(spark):
    header = "STT No.,STTDate,Last Status,Fwd Area Dest"
    files = {
        # One waybill twice in the newest file: the later record counts, and older values fill no gaps.
        "2021-10-27/20211027_a.csv": [header, "S1,05-Oct-2021 07:00,DEL,", 'S1,05-Oct-2021 08:00,POD,""', "Total,2,,"],
        # An older file with other columns in another order; blank and missing numbers do not count.
        "2021-10-26/20211026_a.csv": ["Last Status,STT No.,Origin", "STI,S1,AAA", "BKD,S2,BBB", "BKD, ,CCC", "BKD,,DDD", "Total,4,"],
        "2021-10-25/20211025_a.csv": [header],
    }
    lines = [("landing/delivery_status/" + f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)]
    lines.append(("landing/other/20211028_a.csv", 1, header))
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    rows = {r.sttno: r for r in reports.latest_delivery_status(df).collect()}
    assert set(rows) == {"S1", "S2"}
    one, two = rows["S1"], rows["S2"]
    assert (one.created_at, one.sttdate, one.laststatus, one.origin, one.reports) == (dt.date(2021, 10, 27), "05/10/21 08.00", "POD", None, 3)
    assert (two.created_at, two.sttdate, two.laststatus, two.origin, two.reports) == (dt.date(2021, 10, 26), None, "BKD", "BBB", 1)
