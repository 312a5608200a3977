"""Sources and sinks: written to a fresh folder and read back."""

import glob
import os

from pyspark.sql import functions as F

from parcelmart.sources.files import (
    export_partitioned,
    export_single_file,
    key_batches,
    number_keys,
    read_delimited,
    report_records,
    write_delimited,
    write_fanout,
    write_key_batches,
    write_partitioned_parquet,
)


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    # Made up for the test: ids with leading zeros, quotes, separators and blanks.
    df = spark.createDataFrame([("007", 'say "hi"; ok', "  padded "), ("010", "", None)], "id string, note string, pad string")
    path = str(tmp_path / "out")
    write_delimited(df, path, sep=";")
    back = read_delimited(spark, path, sep=";")
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][:2] == ("007", 'say "hi"; ok')
    assert got[1][0] == "010"


def test_export_single_file_writes_one_file(spark, tmp_path):
    df = spark.range(100).repartition(5).withColumn("flag", F.col("id") % 2)
    path = str(tmp_path / "export")
    export_single_file(df, path, where="flag = 1")
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) == 1
    assert read_delimited(spark, path, sep=";").count() == 50


def test_export_partitioned_replaces_only_present_dates(spark, tmp_path):
    path = str(tmp_path / "by_date")
    a = spark.createDataFrame([("2021-11-14", 1), ("2021-11-15", 2)], "da_batchdate string, v int")
    export_partitioned(a, path, "da_batchdate")
    b = spark.createDataFrame([("2021-11-15", 3)], "da_batchdate string, v int")
    export_partitioned(b, path, "da_batchdate")
    back = read_delimited(spark, path, sep=";")
    assert sorted((str(r["da_batchdate"]), r["v"]) for r in back.collect()) == [("2021-11-14", "1"), ("2021-11-15", "3")]
    header = open(glob.glob(os.path.join(path, "da_batchdate=2021-11-14", "part-*"))[0]).readline().strip()
    assert header == "v"


def test_write_fanout_writes_every_location(spark, tmp_path):
    df = spark.range(3)
    paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    write_fanout(df, paths)
    assert all(read_delimited(spark, p, sep=";").count() == 3 for p in paths)


def test_number_keys_matches_sorted_position(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "c", "a", None, "e", "d", "f", "g"]], "k string")
    got = {r["k"]: r["key_ordinal"] for r in number_keys(df, "k", partitions=3).collect()}
    assert got == {k: i for i, k in enumerate(sorted({"a", "b", "c", "d", "e", "f", "g"}))}


def test_number_keys_is_dense_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = number_keys(spark.range(100_000), "id", partitions=7).selectExpr("count(distinct key_ordinal)", "min(key_ordinal)", "max(key_ordinal)").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(n) == (100_000, 0, 99_999)


def test_key_batches_hold_two_keys_and_keep_the_last_partial_batch(spark, tmp_path):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(["k1", "k1", "k2", "k3", "k4", "k5"])], "key string, v int")
    b = key_batches(df, "key", 2)
    batches = {}
    for r in b.collect():
        batches.setdefault(r["batch"], set()).add(r["key"])
    assert batches == {0: {"k1", "k2"}, 1: {"k3", "k4"}, 2: {"k5"}}
    path = str(tmp_path / "batches")
    write_key_batches(df, "key", path, 2)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "batch=*"))) == ["batch=0", "batch=1", "batch=2"]


def test_partitioned_parquet_overwrites_only_written_partitions(spark, tmp_path):
    path = str(tmp_path / "landed")
    write_partitioned_parquet(spark.createDataFrame([("2021-10-26", 1), ("2021-10-27", 2)], "file_date string, v int"), path, "file_date")
    write_partitioned_parquet(spark.createDataFrame([("2021-10-27", 9)], "file_date string, v int"), path, "file_date")
    assert sorted((str(r["file_date"]), r["v"]) for r in spark.read.parquet(path).collect()) == [("2021-10-26", 1), ("2021-10-27", 9)]


def test_report_records_parse_quotes_and_short_rows(spark):
    # Made up for the test: a landed report with a quoted line break and a trailer.
    lines = [("r/2021-10-26/20211026_x.csv", 1, "A,B,C"), ("r/2021-10-26/20211026_x.csv", 2, 'x,"y\nz", w'),
             ("r/2021-10-26/20211026_x.csv", 3, "only"), ("r/2021-10-26/20211026_x.csv", 4, "Total,2")]
    rl = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    recs, names = report_records(rl, "r/2021-10-26/20211026_x.csv")
    assert names == ["A", "B", "C"]
    got = sorted(tuple(r)[1:] for r in recs.collect())
    assert got == [(2, "x", "y\nz", "w"), (3, "only", None, None), (4, "Total", "2", None)]


def test_load_staging_blank_to_null_and_replacement_char(spark, tmp_path):
    from parcelmart.sources.files import load_staging

    # Made up for the test: a staging file with a header, blanks and a broken character.
    path = tmp_path / "stage.csv"
    path.write_text("id;name;note\n007;  ;a�b\n008;x;\n", encoding="utf-8")
    df = load_staging(spark, str(path), "id string, name string, note string")
    assert sorted(tuple(r) for r in df.collect()) == [("007", None, "a?b"), ("008", "x", None)]


def test_read_latest_drop_takes_the_last_file_by_name(spark, tmp_path):
    from parcelmart.sources.files import read_latest_drop

    for day, body in [("2021-10-26", "A,B\n1,2\n"), ("2021-10-27", "A,B\n3,4\n")]:
        (tmp_path / day).mkdir()
        (tmp_path / day / f"{day.replace('-', '')}_report.csv").write_text(body)
    got = read_latest_drop(spark, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("2021-10-27", "20211027_report.csv", "3", "4")]


def test_materialize_clusters_each_key_in_one_file(spark, tmp_path):
    from parcelmart.sources.files import materialize

    df = spark.range(2000).select((F.col("id") % 37).alias("stt_piece_id"), F.col("id").alias("history_id")).repartition(6)
    path = str(tmp_path / "pieces")
    materialize(df, path, distribute_by="stt_piece_id", sort_by=["stt_piece_id", "history_id"])
    back = spark.read.parquet(path).withColumn("f", F.input_file_name())
    per_key = back.groupBy("stt_piece_id").agg(F.countDistinct("f").alias("files"))
    assert per_key.filter("files > 1").count() == 0
    assert back.count() == 2000


def test_partitioned_write_splits_a_hot_value_over_several_files(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        df = spark.range(400000).select(
            F.when(F.col("id") % 10 == 0, F.lit("2021-10-27")).otherwise(F.lit("2021-10-26")).alias("file_date"),
            F.sha2(F.col("id").cast("string"), 256).alias("line"),
        )
        path = str(tmp_path / "hot")
        write_partitioned_parquet(df, path, "file_date")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    hot = glob.glob(os.path.join(path, "file_date=2021-10-26", "*.parquet"))
    assert len(hot) > 1
    assert spark.read.parquet(path).count() == 400000


def test_tracking_backfill_from_a_service(spark, tmp_path):
    import json

    from parcelmart.plans.tracking import backfill_from_service

    def service(key):
        # Made up for the test: a reply shaped like the tracking service's.
        if key == "BAD":
            raise RuntimeError("502")
        return json.dumps({"stts": [{"stt_no": key, "stt_status": "POD", "history": [
            {"status": "BKD", "location": "HUB", "created_at": "2021-10-01 10:00:00"},
            {"status": "POD", "location": "HUB", "created_at": "2021-10-02 10:00:00"}]}]})

    keys = spark.createDataFrame([("K1",), ("K2",), ("K3",), ("K1",), ("BAD",)], "sttno string")
    path = str(tmp_path / "backfill")
    rows = backfill_from_service(keys, "sttno", service, path)
    got = sorted((r["requested_key"], r["pos"], r["status"]) for r in rows.collect())
    assert got == [(k, p, s) for k in ("K1", "K2", "K3") for p, s in ((1, "BKD"), (2, "POD"))]
    assert len(glob.glob(os.path.join(path, "batch=*"))) == 2


def test_backfill_calls_the_service_once_per_key(spark, tmp_path):
    from parcelmart.plans.tracking import backfill_from_service

    calls = spark.sparkContext.accumulator(0)

    def service(key):
        # Made up for the test: an empty reply for every key.
        calls.add(1)
        return '{"stts": [{"stt_no": "%s", "history": [{"status": "BKD"}]}]}' % key

    keys = spark.createDataFrame([(f"K{i}",) for i in range(7)], "sttno string")
    rows = backfill_from_service(keys, "sttno", service, str(tmp_path / "out"))
    rows.count()
    rows.collect()
    assert calls.value == 7


def test_path_checks_use_the_cluster_file_system(spark, tmp_path):
    from parcelmart.sources.tables import child_names, is_file, stream_path

    folder = tmp_path / "log"
    spark.range(3).write.parquet(str(folder / "batch_id=0"))
    single = tmp_path / "one.parquet"
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "tmp_one"))
    part = next(p for p in (tmp_path / "tmp_one").iterdir() if p.name.startswith("part-"))
    single.write_bytes(part.read_bytes())
    assert child_names(spark, str(folder)) == ["batch_id=0"]
    assert child_names(spark, "file://" + str(folder)) == ["batch_id=0"]
    assert child_names(spark, str(tmp_path / "missing")) == []
    assert is_file(spark, str(single)) and not is_file(spark, str(folder))
    assert stream_path(spark, str(folder)) == str(folder)
    assert stream_path(spark, str(single)).endswith("one.parque[t]")
