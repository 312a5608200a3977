"""Text encoding of questions and passages for the retrieval evaluation.

Encoders are injected: any picklable callable mapping a list of texts to a
``(n, dim)`` array works, such as a wrapper around a neural sentence encoder
loaded once per Python worker.  :class:`HashingEncoder` is a dependency-free
bag-of-words encoder (signed feature hashing) that serves as a baseline model
and keeps the job runnable where no neural model is installed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart.session import ship_package
from parcelmart.sources.tables import Tables

#: Prefixes some encoders expect in front of questions and passages.
QUERY_PREFIX = "query: "
PASSAGE_PREFIX = "passage: "

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens into ``dim`` dimensions, L2-normalised."""

    def __init__(self, dim: int = 64, seed: int = 0):
        self.dim = dim
        self.seed = seed

    def _slot(self, token: str) -> tuple[int, float]:
        h = zlib.crc32(token.encode("utf-8"), self.seed)
        return h % self.dim, (1.0 if (h >> 16) & 1 else -1.0)

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if not t:
                continue
            for tok in _TOKEN.findall(t.lower()):
                j, s = self._slot(tok)
                out[i, j] += s
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


def embed_text(df: DataFrame, text_col: str, encoder: Callable[[Sequence[str]], np.ndarray], prefix: str = "", name: str = "vector") -> DataFrame:
    """Append ``name``: the encoder's vector of ``prefix + text`` (Arrow batches, one call per batch)."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            texts = [None if v is None else prefix + v for v in s.tolist()]
            vecs = encoder(texts)
            yield pd.Series([None if t is None else v.tolist() for t, v in zip(texts, vecs)])

    return df.withColumn(name, encode(F.col(text_col)))


def encode_samples(samples: DataFrame, encoders: dict[str, tuple[Callable, bool]]) -> DataFrame:
    """Vectors of every question and every distinct passage text, per model.

    ``encoders`` maps a model name to ``(encoder, uses_prefixes)``.
    """
    questions = samples.select(F.lit("query").alias("kind"), F.col("query_id").alias("id"), F.col("question").alias("text"))
    passages = (
        samples.select(F.explode("contexts").alias("c"))
        .select(F.lit("passage").alias("kind"), F.col("c.passage_id").alias("id"), F.col("c.text").alias("text"))
        .distinct()
    )
    out = None
    for model, (enc, prefixed) in encoders.items():
        q = embed_text(questions, "text", enc, QUERY_PREFIX if prefixed else "")
        p = embed_text(passages, "text", enc, PASSAGE_PREFIX if prefixed else "")
        part = q.unionByName(p).select(F.lit(model).alias("model"), "kind", "id", "vector")
        out = part if out is None else out.unionByName(part)
    return out


def embed_samples(spark: SparkSession, root: str, dim: int = 64) -> DataFrame:
    """Encode questions and passages with two encoders; the second uses query/passage prefixes."""
    encoders = {"a": (HashingEncoder(dim, seed=1), False), "b": (HashingEncoder(dim, seed=2), True)}
    return encode_samples(Tables(spark, root).qa_sample, encoders)
