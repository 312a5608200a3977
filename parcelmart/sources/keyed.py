"""Stored tables that change by key without being rewritten.

A keyed table is dealt into folders by a hash of its key.  A batch touches the
folders that its own keys fall into: only those are read, joined and written
again, and Spark swaps them in when all their new files are complete.  Inside a
folder rows are sorted by key and carry a Bloom filter, so that a lookup of few
keys also skips most row groups of the folders it opens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators.merge import replace_by_key, update_from
from parcelmart.session import scratch_path
from parcelmart.sources.tables import child_names

#: Folder column, ``<number>of<folders>``, and the mark of the one row that keeps an emptied folder in place.
FOLDER, FILLER = "key_folder", "is_filler"
#: Keys up to which a lookup is a filter on the scan; more keys are joined.
FILTERED_KEYS = 500


class KeyedTable:
    """The keyed table in the folder ``path``; :meth:`create` makes it."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        folders = [name.split("of")[-1] for name in child_names(spark, self.path) if name.startswith(f"{FOLDER}=")]
        if not folders:
            raise ValueError(f"{path} holds no keyed table")
        self.folders = int(folders[0])
        self._rows = spark.read.option("basePath", self.path).parquet(self.path)

    @classmethod
    def create(cls, df: DataFrame, path: str, key: str, folders: int = 64, options: Mapping[str, str] | None = None) -> KeyedTable:
        """Store ``df`` in a new folder; rows with a NULL key are kept as well.

        ``folders`` times the size of a folder is the table; choose it so that a
        folder holds about a gigabyte.  ``options`` go to the Parquet writer.
        """
        _write(df, path, key, folders, range(folders), "errorifexists", options)
        return cls(df.sparkSession, path, key)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return any(name.startswith(f"{FOLDER}=") for name in child_names(spark, path))

    def read(self) -> DataFrame:
        return self._rows.where(~F.col(FILLER)).drop(FOLDER, FILLER)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows of all keys in the one column of ``keys``; opens only the folders that may hold them.

        Up to FILTERED_KEYS keys become a filter that the Parquet reader checks
        against each row group's range and Bloom filter.
        """
        wanted = self._keys(keys).distinct()
        few = [r[0] for r in wanted.limit(FILTERED_KEYS + 1).collect()]
        if len(few) > FILTERED_KEYS:
            return self._folder_rows(self._touched(wanted)).join(wanted, self.key, "left_semi")
        # By default only ten values reach the reader one by one.
        self.spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", FILTERED_KEYS)
        return self._folder_rows(self._touched(wanted)).where(F.col(self.key).isin(few))

    def append(self, batch: DataFrame) -> KeyedTable:
        """Add rows as new files; no stored row is read.  A rerun adds them again."""
        _write(batch.select(*self.read().columns), self.path, self.key, self.folders, (), "append", None)
        return KeyedTable(self.spark, self.path, self.key)

    def replace(self, batch: DataFrame, delete_keys: DataFrame | None = None) -> KeyedTable:
        """:func:`parcelmart.operators.merge.replace_by_key` on the stored table; a rerun with the same keys changes nothing.

        Rows with a NULL key in ``batch`` are added; none are deleted.
        """
        columns = self.read().columns
        batch = self._saved(batch.select(*columns))
        doomed = None if delete_keys is None else self._saved(self._keys(delete_keys).distinct())
        touched = self._touched(batch.select(self.key)) | (set() if doomed is None else self._touched(doomed))
        return self._swap(replace_by_key(self._folder_rows(touched), batch, self.key, doomed), touched)

    def update(self, source: DataFrame, source_key: str, assign: Mapping[str, str]) -> KeyedTable:
        """:func:`parcelmart.operators.merge.update_from` on the stored table: overwrite columns where keys match."""
        source = self._saved(source.where(F.col(source_key).isNotNull()))
        touched = self._touched(self._keys(source.select(source_key)))
        return self._swap(update_from(self._folder_rows(touched), source, {self.key: source_key}, assign), touched)

    def _keys(self, keys: DataFrame) -> DataFrame:
        column = keys.columns[0]
        return keys.select(F.col(column).cast(self._rows.schema[self.key].dataType).alias(self.key)).dropna()

    def _touched(self, keys: DataFrame) -> set[int]:
        found = keys.select(_folder_number(F.col(self.key).cast(self._rows.schema[self.key].dataType), self.folders).alias("n")).distinct()
        return {r.n for r in found.collect()}

    def _folder_rows(self, numbers: set[int]) -> DataFrame:
        return self._rows.where(F.col(FOLDER).isin([f"{n}of{self.folders}" for n in numbers]) & ~F.col(FILLER)).drop(FOLDER, FILLER)

    def _saved(self, df: DataFrame) -> DataFrame:
        """Computed once, before any file of the table changes: the batch may come from the table itself."""
        path = scratch_path(self.spark, "keyed-batch")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _swap(self, rows: DataFrame, touched: set[int]) -> KeyedTable:
        if touched:
            _write(rows, self.path, self.key, self.folders, touched, "overwrite", None)
        return KeyedTable(self.spark, self.path, self.key)


def _folder_number(key: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")


def _write(df: DataFrame, path: str, key: str, folders: int, numbers, mode: str, options: Mapping[str, str] | None) -> None:
    """Write whole folders, each with a filler row, so that a folder without rows replaces its old files too."""
    spark = df.sparkSession
    fillers = spark.createDataFrame([(n,) for n in sorted(numbers)], "_n int")
    empty = fillers.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], F.lit(True).alias(FILLER), "_n")
    rows = df.withColumns({FILLER: F.lit(False), "_n": _folder_number(F.col(key), folders)}).unionByName(empty)
    rows = rows.withColumn(FOLDER, F.concat(F.col("_n").cast("string"), F.lit(f"of{folders}"))).drop("_n")
    # A folder that one key fills is split over several writers.
    writer = rows.hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, key).write.mode(mode).options(**(options or {}))
    writer = writer.option("partitionOverwriteMode", "dynamic").option(f"parquet.bloom.filter.enabled#{key}", "true")
    writer.partitionBy(FOLDER).parquet(path)
