"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.bpe import SPLIT_PATTERN, read_ranks
from parcelmart.llm.common import prepare_workers, stored
from parcelmart.sources.tables import read_table

#: Lengths per block of the two-level suffix sums.
BLOCK = 1024


def encoded_lengths(spark: SparkSession, df: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """One column ``n_tokens``: each row's encoded length (null texts: 0)."""
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(rank_file)
    pattern = SPLIT_PATTERN

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import base64

        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("lengths", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return df.select(count(F.col(text)).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Number of documents per encoded length: n_tokens, n_docs."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row per occurring length taken as the limit.

    Returns context_limit, n_docs (documents of exactly this length),
    docs_longer and tokens_longer (documents above the limit and their whole
    lengths), truncated_total (tokens left when each document is cut at the
    limit), total_tokens, and length_quantile (share of documents no longer
    than the limit).  An empty table gives no rows.

    Suffix sums run in two levels, over blocks of lengths and within each
    block, so no task sees the whole histogram.
    """
    h = histogram.select(F.col("n_tokens").alias("n"), F.col("n_docs").cast("long").alias("c"), F.expr(f"n_tokens div {BLOCK}").alias("b"))
    above = W.orderBy(F.desc("b")).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(0))
    blocks = h.groupBy("b").agg(F.sum("c").alias("bc"), F.sum(F.col("c") * F.col("n")).alias("bt"))
    blocks = blocks.select(
        "b",
        F.coalesce(F.sum("bc").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("bt").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("bc").over(everything).alias("docs"),
        F.sum("bt").over(everything).alias("tokens"),
    )
    longer = W.partitionBy("b").orderBy(F.desc("n")).rowsBetween(W.unboundedPreceding, -1)
    rows = h.join(blocks, "b").select(
        "n",
        "c",
        "docs",
        "tokens",
        (F.col("docs_above") + F.coalesce(F.sum("c").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_above") + F.coalesce(F.sum(F.col("c") * F.col("n")).over(longer), F.lit(0))).alias("tokens_longer"),
    )
    return rows.select(
        F.col("n").alias("context_limit"),
        F.col("c").alias("n_docs"),
        "docs_longer",
        "tokens_longer",
        (F.col("tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n")).alias("truncated_total"),
        F.col("tokens").alias("total_tokens"),
        ((F.col("docs") - F.col("docs_longer")) / F.col("docs")).alias("length_quantile"),
    )


def corpus_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of ``documents`` for every context limit."""
    ranks = read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    histogram = length_histogram(encoded_lengths(spark, read_table(spark, root, "documents"), ranks))
    return context_totals(stored(spark, histogram, "lengths"))
