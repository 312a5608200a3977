"""Properties of whole jobs on the test tables."""

import os

import numpy as np
from pyspark.sql import functions as F

from parcelmart.plans import logistics, model, reports, retrieval


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = sorted(map(tuple, logistics.sla_meet_by_month_route(spark, sf001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        b = sorted(map(tuple, logistics.sla_meet_by_month_route(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_reports_keep_or_drop_the_trailer(spark, sf001):
    b = reports.booking_report_ingest(spark, sf001)
    d = reports.delivery_report_ingest(spark, sf001)
    rl = spark.read.parquet(os.path.join(sf001, "report_line.parquet"))
    newest_b = rl.filter(F.col("file_path").startswith("landing/booking_report/")).agg(F.max("file_path")).first()[0]
    newest_d = rl.filter(F.col("file_path").startswith("landing/delivery_status/")).agg(F.max("file_path")).first()[0]
    assert b.count() == rl.filter(F.col("file_path") == newest_b).count() - 1
    assert d.count() == rl.filter(F.col("file_path") == newest_d).count() - 2
    assert b.columns[0] == "created_at" and "bookingid" in b.columns


def test_nearest_passages_recall_against_brute_force(spark, sf001):
    qa = spark.read.parquet(os.path.join(sf001, "qa_sample.parquet"))
    got = retrieval.nearest_passages(qa).toPandas()
    pool = retrieval.passage_pool(qa).toPandas()
    pool = pool[pool.vec.map(lambda v: v is not None and len(v) > 0 and np.linalg.norm(v) > 0)]
    mat = np.stack(pool.vec.map(lambda v: np.asarray(v, dtype=float) / np.linalg.norm(v)).values)
    recalls = []
    for r in qa.select("query_id", "query_vec_a").collect():
        q = np.asarray(r["query_vec_a"], dtype=float)
        if len(q) != mat.shape[1] or np.linalg.norm(q) == 0:
            continue
        s = mat @ (q / np.linalg.norm(q))
        best = set(pool.passage_id.values[np.argsort(-s, kind="stable")[:5]])
        found = set(got[got.query_id == r["query_id"]].passage_id)
        recalls.append(len(best & found) / len(best))
    assert np.mean(recalls) >= 0.9


def test_delivery_model_predicts_every_waybill(spark, sf001):
    pred = model.delivery_days_model(spark, sf001)
    w = spark.read.parquet(os.path.join(sf001, "waybill.parquet"))
    assert pred.count() == w.count() == pred.select("stt_id").distinct().count()
    assert pred.agg(F.min("predicted_days")).first()[0] >= 0


def test_retrieval_metrics_small_example(spark):
    # Made up for the test: one question whose candidates score 0.9, 0.8, 0.3, 0.2.
    import math

    def vec(c):
        return [float(c), float(math.sqrt(1 - c * c))]

    ctx = [(1, "t1", "x", True, vec(0.9), vec(0.9)), (2, "t2", "x", False, vec(0.8), vec(0.8)),
           (3, "t3", "x", True, vec(0.3), vec(0.3)), (4, "t4", "x", False, vec(0.2), vec(0.2))]
    schema = ("query_id bigint, question string, sub_questions array<struct<entities: array<string>>>, "
              "contexts array<struct<passage_id: bigint, title: string, text: string, is_gold: boolean, vec_a: array<float>, vec_b: array<float>>>, "
              "query_vec_a array<float>, query_vec_b array<float>")
    qa = spark.createDataFrame([(1, "q", [(["t3"],)], ctx, [1.0, 0.0], [1.0, 0.0])], schema)
    m = retrieval.query_metrics_of(retrieval.ranked_candidates(qa), k=2).filter("model = 'a'").first()
    assert m["gold"] == 2 and abs(m["recall_at_5"] - 0.5) < 1e-9 and abs(m["separation"] - 0.1) < 1e-6
    t = retrieval.target_ranks_of(qa).filter("model = 'a'").first()
    assert t["target_rank"] == 3


def test_sla_mart_window_and_filters(spark, sf001):
    import datetime as dt

    mart = logistics.sla_mart(spark, sf001)
    local = F.to_date(F.timestamp_add("HOUR", F.lit(7), F.col("stt_booked_at")))
    bounds = mart.agg(F.min(local).alias("lo"), F.max(local).alias("hi")).first()
    assert bounds["lo"] >= dt.date(2021, 10, 17) and bounds["hi"] <= dt.date(2021, 11, 16)
    assert mart.filter(F.lower("client_name").contains("testing")).count() == 0
    w = spark.read.parquet(os.path.join(sf001, "waybill.parquet"))
    kept = w.filter(local.between(F.lit("2021-10-17").cast("date"), F.lit("2021-11-16").cast("date"))
                    & ~F.lower("created_name").contains("testing"))
    assert mart.select("stt_id").distinct().count() == kept.count()


def test_sla_mart_has_no_copies_and_all_milestones(spark, sf001):
    mart = logistics.sla_mart(spark, sf001)
    assert mart.count() == mart.distinct().count()
    assert mart.where("product is null or product = 'Jagopack'").isEmpty()
    milestones = spark.read.parquet(os.path.join(sf001, "milestone.parquet")).columns
    assert set(milestones) | {"month_pod"} <= set(mart.columns)


def test_local_days_start_at_five_in_the_afternoon_utc(spark):
    from parcelmart.functions import dates

    df = spark.sql("select explode(array(timestamp_ntz'2021-10-01 16:59:59', timestamp_ntz'2021-10-01 17:00:00', timestamp_ntz'2021-10-02 16:59:59', timestamp_ntz'2021-10-02 17:00:00')) t")
    found = [str(r.t) for r in df.where(dates.local_between("t", "2021-10-02", "2021-10-02")).collect()]
    assert found == ["2021-10-01 17:00:00", "2021-10-02 16:59:59"]


def test_stuck_shipments_are_open_and_recent(spark, sf001):
    from parcelmart.functions.logistics import CLOSED_STATUSES

    s = logistics.stuck_shipments(spark, sf001)
    assert s.filter(F.col("last_status").isin(*CLOSED_STATUSES) | F.col("last_status").isNull()).count() == 0
    local = F.to_date(F.timestamp_add("HOUR", F.lit(7), F.col("stt_booked_at")))
    assert s.filter(local < F.lit("2021-10-17").cast("date")).count() == 0
    assert set(r[0] for r in s.select("valid_final").distinct().collect()) <= {"TRUE", "FALSE"}


def test_delivery_report_export_lands_in_its_date_folder(spark, sf001, tmp_path):
    import glob

    from parcelmart.sources.files import export_single_file, newest_report_path

    rl = spark.read.parquet(os.path.join(sf001, "report_line.parquet"))
    folder = reports.report_date_folder(newest_report_path(rl, reports.DELIVERY_REPORT_PREFIX))
    out = str(tmp_path / folder)
    report = reports.delivery_report_ingest(spark, sf001)
    export_single_file(report, out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1 and folder == "2021-10-26"
    header = open(files[0]).readline().strip()
    assert header == ";".join(reports.DELIVERY_COLUMNS)


def test_candidates_are_ranked_without_a_shuffle(spark, sf001):
    for job in (retrieval.candidate_ranks, retrieval.top_k_passages):
        assert "Exchange" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert retrieval.compare_models(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
