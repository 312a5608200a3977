"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "waybill", "milestone", "piece_history_raw", "ledger_entry", "report_line", "tracking_reply",
    "qa_sample", "district", "lane_estimate", "zone_map", "agent_contact", "branch_grid",
    "corporate_sla", "cargo_leg", "ticket", "tracking_recheck",
)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def normalized(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, root: str, digits: int = 9, ordered: bool = False):
    names, expected = duckdb_rows(sql, root)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == names, f"columns differ: {spark_df.columns} vs {names}"
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert g == e
        return
    g, e = normalized(got_rows, digits), normalized(expected, digits)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{sum(e.values())} expected rows, {sum(g.values())} got; "
            f"missing e.g. {missing}; unexpected e.g. {extra}"
        )
