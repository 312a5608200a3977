"""Approximate and learned jobs checked against brute-force answers on the test tables."""

import os

import numpy as np
import pytest
import pandas as pd
import pyarrow.parquet as pq

from parcelmart.plans import embedding, logistics, model, reports


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    """``got`` is a value whose rank is within 1% of n of the exact rank q*n."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    tol = max(0.01 * n, 1.0)
    return (lo - tol) <= target <= (hi + tol)


def test_delivery_hours_quantiles_against_exact_ranks(spark, sf001):
    got = logistics.delivery_hours_quantiles(spark, sf001).toPandas()
    w = pq.read_table(os.path.join(sf001, "waybill.parquet")).to_pandas()
    w = w[w.stt_pod_date.notna()].copy()
    w["hours"] = (w.stt_pod_date - w.stt_booked_at).dt.total_seconds() / 3600
    keys = ["origin", "destination", "product"]
    groups = {k: g.hours.values for k, g in w.groupby(keys, dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.origin, r.destination, r.product)] if (r.origin, r.destination, r.product) in groups else None
        if vals is None:
            key = tuple(np.nan if x is None else x for x in (r.origin, r.destination, r.product))
            vals = next(v for k, v in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        assert r.deliveries == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_delivery_model_beats_the_median_on_held_out_waybills(spark, sf001):
    from pyspark.sql import functions as F

    pred = model.delivery_days_model(spark, sf001)
    w = spark.read.parquet(os.path.join(sf001, "waybill.parquet")).filter(F.col("stt_pod_date").isNotNull())
    lab = w.select("stt_id", F.datediff(F.to_date("stt_pod_date"), F.to_date("stt_booked_at")).alias("y"))
    med = lab.filter(F.col("stt_id") % 10 != 0).agg(F.percentile("y", 0.5)).first()[0]
    hold = lab.filter(F.col("stt_id") % 10 == 0).join(pred, "stt_id")
    r = hold.agg(F.avg(F.abs(F.col("y") - F.col("predicted_days"))).alias("mae"),
                 F.avg(F.abs(F.col("y") - F.lit(med))).alias("base")).first()
    assert r["mae"] < r["base"]


def test_embeddings_are_unit_vectors_and_prefixes_change_them(spark, sf001):
    from pyspark.sql import functions as F

    emb = embedding.embed_samples(spark, sf001, dim=32)
    qa = spark.read.parquet(os.path.join(sf001, "qa_sample.parquet"))
    n_q = qa.count()
    n_p = qa.select(F.explode("contexts").alias("c")).select("c.passage_id", "c.text").distinct().count()
    assert emb.filter("model = 'a'").count() == n_q + n_p
    rows = emb.filter("kind = 'query'").collect()
    norms = [np.linalg.norm(r["vector"]) for r in rows if r["vector"] is not None]
    assert all(abs(x - 1.0) < 1e-5 or x == 0.0 for x in norms)
    enc = embedding.HashingEncoder(16, seed=3)
    assert np.allclose(enc(["a b"]), enc(["a b"])) and not np.allclose(enc(["query: a b"]), enc(["a b"]))


def test_merge_report_parts_takes_the_newest_parts_only(spark):
    # Made-up report files: two days of parts and a newer report that was never split.
    files = {
        "2021-10-01/20211001_r_part1": ["Booking ID,Pieces", "old,1", "total"],
        "2021-10-02/20211002_r_part1": ["Booking ID,Pieces", "a\\1,1", "total"],
        "2021-10-02/20211002_r_part2": ["Pieces,Booking ID", "2,b", "3,c", "total"],
        "2021-10-02/20211002_r": ["Booking ID,Pieces", "whole,1", "total"],
        "2021-10-03/20211003_r": ["Booking ID,Pieces", "newer,1", "total"],
    }
    rows = [(f"landing/booking_report/{name}.csv", i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    merged = reports.merge_report_parts(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    assert sorted((r["Booking ID"], r["Pieces"]) for r in merged.collect()) == [("a1", "1"), ("b", "2"), ("c", "3")]


def test_centre_ranker_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from parcelmart.plans.retrieval import centre_ranker

    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 4))
    vecs = [rng.normal(size=4).tolist() for _ in range(40)] + [[1.0, 2.0], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "id int, v array<double>")
    top3 = centre_ranker(spark, centres, 3)
    top_all = centre_ranker(spark, centres, 10)
    got = {r["id"]: (r["t3"], r["ta"]) for r in df.select("id", top3("v").alias("t3"), top_all("v").alias("ta")).collect()}
    for i, v in enumerate(vecs[:40]):
        order = np.argsort(-(centres @ np.asarray(v)), kind="stable").tolist()
        assert got[i] == (order[:3], order)
    assert got[40] == ([-3], [-3]) and got[41] == ([-1], [-1])
    wide = centre_ranker(spark, centres, 1, np.ones(6, "int64"), 5)
    assert all(len(r[0]) == 5 for r in df.filter("id < 40").select(wide("v")).collect())
    assert df.select(F.get(centre_ranker(spark, centres, 1)("v"), 0).alias("c")).filter("c >= 0").count() == 40


@pytest.mark.parametrize("centres", [44, 3])
def test_nearest_passages_miss_none_beyond_the_first_clusters(spark, monkeypatch, centres):
    from parcelmart.plans import retrieval
    from parcelmart.plans.retrieval import nearest_passages

    monkeypatch.setattr(retrieval, "CENTRE_BYTES", centres * 8 * 8)
    # Made-up vectors without clusters of their own, so neighbours lie in many of them.
    rng = np.random.default_rng(4)
    pool, queries = rng.normal(size=(2000, 8)), rng.normal(size=(20, 8))
    rows = [(q, queries[q].tolist(), [(int(p), pool[p].tolist()) for p in range(q * 100, q * 100 + 100)]) for q in range(20)]
    samples = spark.createDataFrame(rows, "query_id long, query_vec_a array<double>, contexts array<struct<passage_id: long, vec_a: array<double>>>")
    found = {(r.query_id, r.rank): r.passage_id for r in nearest_passages(samples, k=5, probes=2).collect()}
    exact = np.argsort(-(queries @ (pool / np.linalg.norm(pool, axis=1, keepdims=True)).T), axis=1)[:, :5]
    assert found == {(q, i + 1): int(exact[q, i]) for q in range(20) for i in range(5)}


def test_nearest_passages_list_no_pairs(spark):
    from parcelmart.plans.retrieval import nearest_passages

    # Made-up vectors without clusters of their own, and one passage vector that very many share.
    rng = np.random.default_rng(5)
    pool, queries = rng.normal(size=(3000, 8)), rng.normal(size=(600, 8))
    pool[::3] = pool[0]
    queries[0] = pool[0]
    rows = [(q, queries[q].tolist(), [(p, pool[p].tolist()) for p in range(q * 5, q * 5 + 5)]) for q in range(600)]
    samples = spark.createDataFrame(rows, "query_id long, query_vec_a array<double>, contexts array<struct<passage_id: long, vec_a: array<double>>>")
    nearest = nearest_passages(samples, k=5)
    found = {(r.query_id, r.rank): r.passage_id for r in nearest.collect()}
    assert [found[0, i] for i in range(1, 6)] == [0, 3, 6, 9, 12] and len(found) == 3000
    # No join makes a row for each query and passage, whose vectors an expression would then multiply.
    assert "zip_with" not in nearest._jdf.queryExecution().executedPlan().toString()


def test_nearest_passages_send_the_pool_whole_to_no_task(spark):
    from parcelmart.plans.retrieval import nearest_passages

    def sent(node):
        """Columns of all tables that the executed plan broadcast."""
        if "QueryStage" in node.getClass().getSimpleName():
            return sent(node.plan())
        below = [s for i in range(node.children().size()) for s in sent(node.children().apply(i))]
        if node.nodeName() != "BroadcastHashJoin":
            return below
        side = node.left() if "Left" in node.buildSide().toString() else node.right()
        return [*below, side.schema().simpleString()]

    # Made-up vectors.
    rng = np.random.default_rng(6)
    rows = [(q, rng.normal(size=4).tolist(), [(q * 5 + i, rng.normal(size=4).tolist()) for i in range(5)]) for q in range(20)]
    samples = spark.createDataFrame(rows, "query_id long, query_vec_a array<double>, contexts array<struct<passage_id: long, vec_a: array<double>>>")
    nearest = nearest_passages(samples, probes=2)
    assert len(nearest.collect()) == 100
    tables = sent(nearest._jdf.queryExecution().executedPlan().executedPlan())
    assert tables and not [t for t in tables if "array" in t], tables
