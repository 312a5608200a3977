"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.session import scratch_path, ship_package

#: ASCII capitals and their small letters, for case folding that leaves other scripts alone.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Texts that a Python worker receives at once, and their bytes from which a batch ends; whole texts can be long.
TEXTS_PER_BATCH, BYTES_PER_BATCH = 500, 4_000_000

#: Rows with this remainder of crc32(id) modulo 4 are never learned from.
HELD_OUT_REMAINDER = 2


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package and receive texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker calls it at the end of a task, as it lives on idle."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # only glibc keeps freed memory in this way
        pass


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the held-out quarter, decided by its id alone."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a bound variable.

    Spark may inline a column's expression wherever it is used, also inside
    higher-order functions, where it would run again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later jobs read the files, so neither a lost executor nor a second use
    repeats the work behind them.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``label`` and text of up to ``per_class`` documents of each class, in the order of a hash of their text.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label`` (null: no class).
    Only ids and hashes are ranked; the few chosen ids are sent to the texts.
    """
    hashes = docs.select("doc_id", F.xxhash64("text").alias("_hash")).join(labels.select("doc_id", label).dropna(), "doc_id")
    place = F.row_number().over(W.partitionBy(label).orderBy("_hash", "doc_id"))
    chosen = hashes.withColumn("_place", place).where(F.col("_place") <= per_class).select("doc_id", label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(label, "text")


def broadcast_if_small(df: DataFrame, rows: int, most_rows: int) -> DataFrame:
    """Hint a broadcast only for a side counted at no more than ``most_rows`` rows."""
    return F.broadcast(df) if rows <= most_rows else df


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression without intercept, by Newton steps with an L2 penalty."""
    w, weights = np.zeros(x.shape[1]), np.ones(len(x)) if weights is None else weights
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (y - p)) - penalty * w
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
