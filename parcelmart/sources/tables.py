"""Loading the warehouse's raw tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<root>/<table>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan, so callers
select what they need and nothing more is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the parcel carrier's warehouse that the jobs read.
TABLES = (
    "waybill",
    "milestone",
    "piece_history_raw",
    "ledger_entry",
    "report_line",
    "tracking_reply",
    "qa_sample",
    "district",
    "lane_estimate",
    "zone_map",
    "agent_contact",
    "branch_grid",
    "corporate_sla",
    "cargo_leg",
    "ticket",
    "tracking_recheck",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables below one root: ``Tables(spark, root).waybill``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or an object store) and its path object."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system the cluster uses."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below folder ``path`` (empty when it does not exist)."""
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches directories.  A table stored as a single file is
    watched through a glob that matches exactly that file.
    """
    if is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path
