"""Column rules on small hand-made rows, including odd ones (NULL, empty, blanks)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelmart.functions import dates as D
from parcelmart.functions import logistics as L
from parcelmart.functions.text import normalize_headers, scrub_control_chars, strip_marker, third_char_digit
from parcelmart.functions.vectors import cosine


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


PHONES = [
    ("6280812345678", "0812345678", "TRUE"),
    ("620812345678", "0812345678", "TRUE"),
    ("6262812345678", "0812345678", "TRUE"),
    ("622812345678", "0812345678", "TRUE"),
    ("812345678", "0812345678", "TRUE"),
    ("2812345678", "0812345678", "TRUE"),
    ("00812345678", "0812345678", "TRUE"),
    ("0812-345-678", "0812345678", "TRUE"),
    ("62812345678", "0812345678", "TRUE"),
    ("65812345678", "0812345678", "TRUE"),
    ("812-345-678", "0812-345-678", "TRUE"),
    ("+62812345678", None, "FALSE"),
    ("+62-812345678", "+62812345678", "FALSE"),
    ("0811111122", "0811111122", "FALSE"),
    ("0833333322", "0833333322", "TRUE"),
    ("081234567", "081234567", "FALSE"),
    ("", None, "FALSE"),
    (" 0812345678", None, "FALSE"),
    (None, None, "FALSE"),
    ("n/a", None, "FALSE"),
]


def test_classify_channel_rules(spark):
    rows = [
        ("0900", "B200", "pos", "POS"),
        ("1900", "X", "internal", "CORPORATE"),
        ("1900", "X", "pos", "CBP"),
        ("1900", "B200", "pos", "BUKALAPAK"),
        ("5000", "B100", "pos", "OTHER"),
        ("5000", "XT100", "pos", "TOKOPEDIA"),
        ("8800", "AW00", "pos", "CUST APP"),
        ("5000", "AG00", "pos", "OTHER"),
        ("5000", "  B9", "pos", "BUKALAPAK"),
        ("5000", "  T9", None, "TOKOPEDIA"),
        ("5000", " AD1", None, "CUST APP"),
        ("8100", "AG1", None, "CUST APP"),
        (None, None, None, "OTHER"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "no string, sid string, by string")
    got = [r[0] for r in df.select(L.classify_channel("no", "sid", "by")).collect()]
    assert got == [r[3] for r in rows]


def test_journey_stage(spark):
    df = spark.createDataFrame([("CARGO TRUCK",), ("CARGO PLANE",), ("STI DEST-SC",), ("POD",), (None,), ("bkd",)], "s string")
    got = [tuple(r) for r in df.select(L.status_system("s"), L.journey_stage(L.status_system("s"))).collect()]
    assert got == [("TRUCK", "Linehaul"), ("E-CARGO", "Linehaul"), ("STI DEST-SC", "Last Mile"),
                   ("POD", "Finished"), (None, "Finished"), ("bkd", "Finished")]


def test_sla_outcome_branches(spark):
    rows = [("POD", 2, True, 2), ("POD", 3, True, 2), ("STI", None, False, 2), ("POD", None, False, 2),
            ("CNX", 9, True, 2), ("SPOD", None, False, 2), (None, None, False, 2), ("RTS", 1, True, 2)]
    df = spark.createDataFrame(rows, "s string, taken int, has_pod boolean, sla int")
    pod = F.when(F.col("has_pod"), F.lit(1))
    got = [r[0] for r in df.select(L.sla_outcome(F.col("s"), pod, F.col("taken"), F.lit(2), F.col("sla"))).collect()]
    assert got == ["Meet SLA", "Late SLA", "ON PROCESS Late SLA", "Undefined", "Closed", "Forced Closed", "Undefined", "Undefined"]


def test_day_and_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23, 59), dt.datetime(2021, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(D.day_diff("a", "b"), D.hour_diff("a", "b"), D.hour_diff("b", "a")).first()
    assert tuple(r) == (1, 1, -1)


def test_timestamp_parsing_is_strict(spark):
    vals = ["2021-10-01 10:00:00", "2021-10-01 10:00:00.123456", "2021-10-01 10:00:00.1", "", "  ",
            "02/2021-10-01 10:00:00.000001", "2021-02-30 10:00:00", "2021-10-1 10:00:00", None]
    got = one_col(spark, vals, D.parse_timestamp)
    assert got[:3] == [dt.datetime(2021, 10, 1, 10), dt.datetime(2021, 10, 1, 10, 0, 0, 123456), dt.datetime(2021, 10, 1, 10, 0, 0, 100000)]
    assert got[3:] == [None] * 6


def test_reformat_report_time(spark):
    got = one_col(spark, ["04-Oct-2021 09:05", "4-oct-2021 9:05", "", None, "Total"], D.reformat_timestamp)
    assert got == ["04/10/21 09.05", "04/10/21 09.05", None, None, None]


def test_strip_marker_first_kind_only(spark):
    got = one_col(spark, ["A(P)(V)", "A(PL)", "B(V) C(V)", "plain", None], strip_marker)
    assert got == ["A(V)", "A", "B C", "plain", None]


def test_third_char_digit(spark):
    got = one_col(spark, ["2-3", "7-10", "10-12", "1", " 2-3", "2 - 3", "", None], third_char_digit)
    assert got == [3, 1, 0, 0, 0, 0, 0, 0]


def test_scrub_control_chars(spark):
    # Made up for the test: remarks with real and escaped control characters.
    got = one_col(spark, ["a\tb", "a\\tb", "x\\ny\r\n", "\\\\n", None], scrub_control_chars)
    assert got == ["ab", "ab", "xy", "\\", None]


def test_normalize_headers():
    assert normalize_headers(["STT No.", "Disc %", "Addr-1", "Booking ID"]) == ["sttno", "disc", "addr", "bookingid"]
    with pytest.raises(ValueError):
        normalize_headers(["Addr-1", "Addr"])


def test_cosine_edge_cases(spark):
    rows = [([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0]),
            ([1.0], [1.0, 0.0]), ([], []), (None, [1.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine("a", "b")).collect()]
    assert got == [1.0, 0.0, None, None, None, None]
