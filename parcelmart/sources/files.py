"""Delimited-file readers and writers, and the landed-report layout.

Landed reports live as ``<root>/<kind>/<yyyy-MM-dd>/<yyyyMMdd>_<name>.csv``.
In the warehouse they are also available record by record
(``report_line``: ``file_path, line_no, line``), which lets a report be parsed
in parallel: each record is parsed on its own with ``from_csv``, so one large
file is not forced into a single task.

Writers never delete anything they did not create: they write into the path
they are given with Spark's own overwrite semantics.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.session import reliable_checkpoint_dir

#: CSV writer options: RFC 4180 quoting, no trimming, empty text stays empty.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

#: CSV record options: ``"`` quoting with doubled quotes, blanks after a separator skipped.
CSV_RECORD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}


# --- readers -------------------------------------------------------------------------


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headered delimited files as text columns (no type inference; ids keep their zeros)."""
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("inferSchema", "false")
        .csv(path)
    )


def load_staging(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Positional load of headered ``;`` files into an all-text staging schema.

    Empty or blank values become NULL and undecodable bytes (U+FFFD) become ``?``.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(F.trim(c) != F.lit(""), F.regexp_replace(c, "�", "?"))
        out.append(c.alias(f.name))
    return df.select(*out)


def newest_file(spark: SparkSession, root: str, prefix: str = "") -> str | None:
    """Path of the lexicographically greatest file below ``root`` (its dated folder included).

    Only file names are listed (``binaryFile`` with the content column pruned);
    one path reaches the driver.  ``prefix`` restricts the search to file names
    starting with it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    if prefix:
        files = files.filter(F.substring_index(F.col("path"), "/", -1).startswith(prefix))
    row = files.agg(F.max("path").alias("p")).first()
    return row["p"] if row else None


def read_latest_drop(spark: SparkSession, root: str, sep: str = ",") -> DataFrame | None:
    """The newest landed file below ``root`` as text columns, with its folder and name."""
    path = newest_file(spark, root)
    if path is None:
        return None
    df = read_delimited(spark, path, sep)
    return df.select(
        F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def parse_header(line: str) -> list[str]:
    """Field names of one CSV header record."""
    rows = list(csv.reader(io.StringIO(line), skipinitialspace=True))
    return rows[0] if rows else []


def newest_report_path(report_line: DataFrame, prefix: str) -> str | None:
    """The greatest ``file_path`` (byte order) below ``prefix``; one value reaches the driver."""
    p = prefix if prefix.endswith("/") else prefix + "/"
    row = report_line.filter(F.col("file_path").startswith(p)).agg(F.max("file_path").alias("p")).first()
    return row["p"] if row else None


def report_records(report_line: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """Records of one landed report (after its header) and the raw header names.

    The result has ``file_path``, ``line_no`` and one text column per header
    field (named ``_f0``, ``_f1``, ...); missing trailing fields are NULL.
    """
    lines = report_line.filter(F.col("file_path") == F.lit(path))
    head = lines.filter(F.col("line_no") == F.lit(1)).select("line").first()
    names = parse_header(head["line"]) if head else []
    schema = ", ".join(f"_f{i} string" for i in range(len(names)))
    parsed = lines.filter(F.col("line_no") > F.lit(1)).select(
        "file_path", "line_no", F.from_csv(F.col("line"), schema, CSV_RECORD_OPTIONS).alias("_r")
    )
    cols = [F.col(f"_r._f{i}").alias(f"_f{i}") for i in range(len(names))]
    return parsed.select("file_path", "line_no", *cols), names


# --- writers -------------------------------------------------------------------------


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Headered delimited files, RFC 4180 quoting, overwriting ``path``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("sep", sep).csv(path)


def export_single_file(df: DataFrame, path: str, sep: str = ";", where: str | None = None) -> None:
    """Unload a (filtered) result as one headered file in the folder ``path``.

    Meant for operational exports of bounded size: the result is computed in
    parallel, and only the writing passes through one task.
    """
    out = df.filter(where) if where else df
    write_delimited(out.repartition(1), path, sep)


def export_partitioned(df: DataFrame, path: str, by: str | Sequence[str], sep: str = ";") -> None:
    """One folder per value of ``by`` (the column leaves the files); only those folders are replaced.

    Rows are rebalanced by ``by``: small values land in one file each, and
    adaptive execution splits a value holding a large share of rows over
    several writer tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .option("sep", sep)
        .partitionBy(*cols)
        .csv(path)
    )


def write_fanout(df: DataFrame, paths: Iterable[str], sep: str = ";") -> None:
    """Write one result to several locations, computing it once."""
    cached = df.persist()
    try:
        for p in paths:
            write_delimited(cached, p, sep)
    finally:
        cached.unpersist()


def number_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``key`` values with a dense 0-based ordinal in key order.

    Keys are range-partitioned and numbered within each partition; each
    partition's offset comes from the per-partition counts (one small row per
    partition), so no single task sees all keys.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = keys.repartitionByRange(n, key).sortWithinPartitions(key)
    # Saved once: counting and numbering must see the same partitions.
    reliable_checkpoint_dir(df.sparkSession)
    local = ranged.select(
        key,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    starts = local.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    offsets = starts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return local.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("key_ordinal")
    )


def key_batches(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """Append ``batch``: ordinal of the row's key divided by ``n`` (the last batch may be partial)."""
    numbered = number_keys(df, key).select(key, (F.col("key_ordinal") / F.lit(n)).cast("bigint").alias("batch"))
    return df.join(numbered, key, "inner")


def write_key_batches(df: DataFrame, key: str, path: str, n: int = 2, sep: str = ";") -> None:
    """Numbered files, each with all rows of ``n`` consecutive keys (``batch=<k>`` folders)."""
    b = key_batches(df, key, n)
    (
        b.repartition("batch")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .option("sep", sep)
        .partitionBy("batch")
        .csv(path)
    )


def write_partitioned_parquet(df: DataFrame, path: str, by: str | Sequence[str]) -> None:
    """Parquet partitioned by ``by``; only the partitions present in ``df`` are replaced."""
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def materialize(df: DataFrame, path: str, distribute_by: str | Sequence[str] | None = None, sort_by: Sequence[str] = ()) -> None:
    """Write a table clustered by ``distribute_by`` and sorted within files by ``sort_by``.

    Rows of one key land in the same files (a key holding a large share of
    rows is split over several by adaptive execution), and the sort order gives
    Parquet tight min/max statistics, so later filters on those columns skip
    row groups.
    """
    out = df
    if distribute_by:
        cols = [distribute_by] if isinstance(distribute_by, str) else list(distribute_by)
        out = out.hint("rebalance", *cols)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


def store_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` at ``path`` as the new catalog table ``table``, bucketed and sorted by ``key``.

    Tables with as many buckets on the same key join, and group by it, without a
    shuffle.  Each bucket is one file, so a key that holds a large share of all
    rows makes a large one; :func:`materialize` splits such keys instead.
    """
    ordered = df.repartition(buckets, key)
    ordered.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Register what :func:`store_bucketed` wrote at ``path`` in a session whose catalog does not know it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)
