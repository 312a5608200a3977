"""Keyed tables: what a batch changes, and which files it touches."""

import os

from pyspark.sql import functions as F

from parcelmart.plans import ledger, loads
from parcelmart.sources import files
from parcelmart.sources.keyed import FOLDER, KeyedTable
from parcelmart.sources.tables import Tables


def folders_written(path):
    """Newest file time of every folder."""
    return {d: max(os.stat(os.path.join(path, d, f)).st_mtime_ns for f in os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith(FOLDER)}


def rows_read(df):
    """Rows that the scan of an executed query let through."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if hasattr(plan, "finalPhysicalPlan") and plan.nodeName() == "AdaptiveSparkPlan" else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def table(spark, path, folders=64):
    rows = spark.range(2000).select(F.when(F.col("id") > 4, F.concat(F.lit("k"), F.col("id"))).alias("key"), F.col("id").cast("int").alias("value"))
    return KeyedTable.create(rows, path, "key", folders), {(r.key, r.value) for r in rows.collect()}


def content(keyed):
    return sorted(((r.key or "", r.value) for r in keyed.read().collect()))


def test_a_batch_rewrites_only_its_own_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    keyed, before = table(spark, path)
    stamps = folders_written(path)
    assert len(stamps) == 64
    batch = spark.createDataFrame([("k10", -1), ("k10", -2), ("k11", -3), ("new", -4)], "key string, value int")
    expected = sorted((k or "", v) for k, v in before if k not in ("k10", "k11")) + [("k10", -1), ("k10", -2), ("k11", -3), ("new", -4)]
    keyed = keyed.replace(batch)
    assert content(keyed) == sorted(expected)
    changed = [d for d, stamp in folders_written(path).items() if stamp != stamps[d]]
    assert 1 <= len(changed) <= 3
    assert content(keyed.replace(batch)) == sorted(expected)
    assert content(keyed.replace(batch.limit(0))) == sorted(expected)


def test_emptied_folders_stay_empty_and_null_keys_stay(spark, tmp_path):
    keyed, _ = table(spark, str(tmp_path / "t"), folders=3)
    keyed = keyed.replace(keyed.read().limit(0), delete_keys=keyed.read().select("key"))
    assert content(keyed) == [("", v) for v in range(5)]
    assert KeyedTable(spark, keyed.path, "key").folders == 3


def test_update_overwrites_matching_rows(spark, tmp_path):
    keyed, before = table(spark, str(tmp_path / "t"))
    source = spark.createDataFrame([("k7", 70), ("k7", 71), ("nobody", 1), (None, 2)], "name string, n int")
    assert content(keyed.update(source, "name", {"value": "n"})) == sorted((k or "", 71 if k == "k7" else v) for k, v in before)


def test_a_batch_may_come_from_the_table_itself(spark, tmp_path):
    keyed, before = table(spark, str(tmp_path / "t"))
    doubled = keyed.read().where("key is not null").withColumn("value", (F.col("value") * 2).cast("int"))
    assert content(keyed.replace(doubled)) == sorted((k or "", 2 * v if k else v) for k, v in before)


def test_few_keys_skip_row_groups(spark, tmp_path):
    # Even numbers only: an odd one lies within a row group's range, so only the Bloom filter rules it out.
    rows = spark.range(200_000).select((F.col("id") * 2).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    keyed = KeyedTable.create(rows, str(tmp_path / "t"), "key", folders=2, options={"parquet.block.size": "200000", "parquet.page.size.row.check.min": "100"})
    found = keyed.rows_of(spark.createDataFrame([(20_000,), (20_001,), (None,)], "key int"))
    assert [r.key for r in found.collect()] == [20_000]
    assert rows_read(found) < 20_000
    assert rows_read(keyed.rows_of(spark.createDataFrame([(20_001,)], "key long"))) == 0
    assert keyed.rows_of(rows.select("key").where("key < 3000")).count() == 1500


def test_ledger_batches_read_and_write_only_their_waybills(spark, data_root, tmp_path):
    entries = Tables(spark, os.path.join(data_root, "odd")).ledger_entry
    since = F.lit(ledger.DEFAULT_DELTA_FROM).cast("timestamp_ntz")
    old, new = (entries.select(*ledger.LEDGER_COLUMNS).where(c) for c in (F.col("pg_trx_created_at") < since, F.col("pg_trx_created_at") >= since))
    make = lambda df, name: KeyedTable.create(df, str(tmp_path / name), "pg_trx_stt_no", folders=8)
    before = ledger.latest_entries(old)
    history, latest = loads.refresh_payment_latest(new, make(old, "history"), make(before, "latest"))
    rows = lambda df: sorted(map(str, df.select(*ledger.LEDGER_COLUMNS).where("pg_trx_stt_no is not null").collect()))
    assert rows(latest.read()) == rows(ledger.refresh_latest_table(before, entries))
    assert history.read().count() == entries.count()


def test_tables_bucketed_alike_join_without_a_shuffle(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    stored = {name: files.store_bucketed(getattr(t, name), f"bucketed_{name}", str(tmp_path / name), "stt_no", 8) for name in ("waybill", "milestone")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = stored["waybill"].join(stored["milestone"], "stt_no", "left")
        assert joined.count() == t.waybill.join(t.milestone, "stt_no", "left").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        spark.sql("DROP TABLE bucketed_waybill")  # an external table: its files stay
        again = files.open_bucketed(spark, "bucketed_waybill", str(tmp_path / "waybill"), "stt_no", 8)
        assert "Exchange" not in again.join(stored["milestone"], "stt_no")._jdf.queryExecution().executedPlan().toString()
        assert again.count() == t.waybill.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in stored:
            spark.sql(f"DROP TABLE IF EXISTS bucketed_{name}")
