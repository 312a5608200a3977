"""Distributed lookups against the carrier's tracking service.

The service client is injected as a plain function ``fetch(key) -> body``; it
must be idempotent, because a retried task repeats its calls.  Concurrency is
bounded by the number of partitions, and a failing call becomes an ``error``
value on its row instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.sources.tables import child_names

REPLY_SCHEMA = "requested_key string, fetched_at timestamp_ntz, body string, error string"


def fetch_by_key(
    keys: DataFrame, key_col: str, fetch: Callable[[str], str | None], partitions: int | None = None, attempts: int = 1, pause: float = 1.0
) -> DataFrame:
    """One reply per distinct non-NULL key: ``requested_key, fetched_at, body, error``.

    A failing call is made up to ``attempts`` times, after ``pause`` seconds at
    first and twice as long each further time.
    """
    distinct = keys.select(F.col(key_col).alias("requested_key")).filter(F.col("requested_key").isNotNull()).distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies, errors, stamps = [], [], []
            for k in pdf["requested_key"]:
                for attempt in range(attempts):
                    try:
                        body, error = fetch(k), None
                        break
                    except Exception as exc:  # the error is returned on the row
                        body, error = None, f"{type(exc).__name__}: {exc}"
                        if attempt + 1 < attempts:
                            time.sleep(pause * 2**attempt)
                bodies.append(body)
                errors.append(error)
                stamps.append(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame(
                {"requested_key": pdf["requested_key"], "fetched_at": stamps, "body": bodies, "error": errors}
            )

    return distinct.repartition(partitions or keys.sparkSession.sparkContext.defaultParallelism).mapInPandas(call, REPLY_SCHEMA)


def fetch_logged(
    keys: DataFrame, key_col: str, fetch: Callable[[str], str | None], log_path: str, waves: int = 10, partitions: int | None = None, attempts: int = 3, pause: float = 1.0
) -> DataFrame:
    """:func:`fetch_by_key` with a log of replies at ``log_path`` that a stopped run takes up again.

    The keys are called in ``waves`` of about equal size, and each finished wave
    is added to the log.  Keys with a logged reply are not called again, those
    with a logged error are.  Returns one row per key: its newest reply, or its
    newest error where there is no reply.
    """
    spark = keys.sparkSession
    wanted = keys.select(F.col(key_col).alias("requested_key")).dropna().distinct()
    for wave in range(waves):
        due = wanted.where(F.pmod(F.xxhash64("requested_key"), F.lit(waves)) == wave)
        if child_names(spark, log_path):
            answered = spark.read.schema(REPLY_SCHEMA).parquet(log_path).where("error is null").select("requested_key")
            due = due.join(answered, "requested_key", "left_anti")
        fetch_by_key(due, "requested_key", fetch, partitions, attempts, pause).write.mode("append").parquet(log_path)
    log = spark.read.schema(REPLY_SCHEMA).parquet(log_path).join(wanted, "requested_key", "left_semi")
    newest = F.max(F.struct(F.col("error").isNull().alias("ok"), "fetched_at", "body", "error")).alias("r")
    return log.groupBy("requested_key").agg(newest).select("requested_key", "r.fetched_at", "r.body", "r.error")
