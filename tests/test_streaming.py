"""Streaming upserts: files arrive in several batches, the query stops and resumes."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from parcelmart.plans.ledger import latest_entries
from parcelmart.streaming.ledger import LEDGER_SCHEMA, latest_ledger_view, start_ledger_latest

T0 = dt.datetime(2021, 11, 1, 8, 0)


def ledger_parts():
    d = Decimal
    rows = [
        (1, "W1", "booking", d("10.00"), "debit", T0),
        (2, "W1", "booking", d("20.00"), "debit", T0 + dt.timedelta(days=2)),
        (3, "W1", "booking", d("25.00"), "debit", T0 + dt.timedelta(days=2)),
        (4, "W2", "cod_fee", d("5.00"), "credit", T0 + dt.timedelta(days=1)),
        (5, "W1", "booking", d("99.00"), "debit", T0 - dt.timedelta(days=9)),
        (6, "", "withdraw", d("1.00"), "debit", T0),
        (7, "W2", "cod_fee", d("6.00"), "credit", T0 + dt.timedelta(days=1)),
        (7, "W2", "cod_fee", d("6.00"), "credit", T0 + dt.timedelta(days=1)),
        (8, None, "withdraw", d("1.00"), "debit", T0),
        (9, "W3", "booking", None, None, None),
    ]
    return [rows[0:3], rows[3:5], rows[5:8], rows[8:]]


ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "decimal(18,2)": pa.decimal128(18, 2), "timestamp_ntz": pa.timestamp("us")}


def write_part(folder, i, rows, schema):
    fields = [c.split(" ", 1) for c in schema.split(", ")]
    arrow_schema = pa.schema([(n, ARROW_TYPES[t]) for n, t in fields])
    t = pa.Table.from_pylist([dict(zip([n for n, _ in fields], r)) for r in rows], schema=arrow_schema)
    pq.write_table(t, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_ledger_stream_survives_restart(spark, tmp_path):
    src, target, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    os.makedirs(src)
    parts = ledger_parts()
    for i, p in enumerate(parts[:2]):
        write_part(src, i, p, LEDGER_SCHEMA)
    start_ledger_latest(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        write_part(src, i, p, LEDGER_SCHEMA)
    # A restarted query resumes from the checkpoint and sees only the new files.
    start_ledger_latest(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = latest_ledger_view(spark, target)
    everything = spark.createDataFrame([r for p in parts for r in p], LEDGER_SCHEMA)
    expected = latest_entries(everything)
    cols = got.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.select(*cols).collect()), key=repr)


def test_upsert_does_not_read_older_batches(spark, tmp_path):
    from parcelmart.streaming.changelog import upsert_batch

    path = tmp_path / "log"
    (path / "batch_id=0").mkdir(parents=True)
    (path / "batch_id=0" / "part-0.parquet").write_text("not a Parquet file, made up for this test")
    upsert_batch(spark, spark.range(3), 1, str(path), lambda rows: rows.distinct(), ["id"])
    assert spark.read.parquet(str(path / "batch_id=1")).count() == 3
