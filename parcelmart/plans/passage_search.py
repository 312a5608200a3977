"""Searching the whole passage pool: by keywords, and with an encoder learned from the passages.

The encoder is latent semantic analysis.  Words are hashed into a fixed number of
buckets, so a text is a sparse row of weighted counts, and the encoder is the
span of the rows' strongest directions.  A randomised decomposition finds it in a
few passes: each multiplies every row with the current directions where the row
lies, and only sums as large as the encoder itself are sent on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators.reshape import top_k
from parcelmart.operators.shelves import LEAST_SHELVES, foremost, search_shelves
from parcelmart.plans.embedding import embed_text
from parcelmart.plans.retrieval import nearest_passages
from parcelmart.session import scratch_path, ship_package
from parcelmart.sources.tables import Tables

#: Passages returned for each question.
TOP = 5
#: Saturation of repeated words and weight of a passage's length in the keyword score.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Words of passages that a task of the keyword search holds at once.
POSTINGS = 4_000_000
#: Word buckets and vector length of the learned encoder, and passes over the corpus.
BUCKETS, DIMENSIONS, PASSES = 1 << 15, 256, 4
#: Buckets whose sums travel as one row, and texts that a task multiplies with the encoder.
BLOCK, TEXTS = 256, 50_000

_WORD = re.compile(r"[^\W_]+")


def pool_texts(samples: DataFrame) -> DataFrame:
    """passage_id, title and text of every passage; a repeated id keeps its first ones by query id, then position."""
    listed = samples.select("query_id", F.posexplode("contexts").alias("pos", "c")).where(F.col("c.passage_id").isNotNull())
    first = listed.groupBy(F.col("c.passage_id").alias("passage_id")).agg(F.min(F.struct("query_id", "pos", "c.title", "c.text")).alias("f"))
    return first.select("passage_id", "f.title", "f.text")


# --- keywords ---------------------------------------------------------------------------------


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case (null: none)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(found, F.lower)


def best_on_shelf(k: int):
    """Search of one shelf of words with their passages and weights: the ``k`` greatest sums for each question."""

    def load(stock: pd.DataFrame):
        ids = np.unique(np.concatenate(stock["ids"].to_numpy()))
        held = {w: (np.searchsorted(ids, i), s) for w, i, s in zip(stock["word"], stock["ids"], stock["weights"])}

        def answer(asked: pd.DataFrame) -> pd.DataFrame:
            out = []
            for question, (query, terms) in enumerate(zip(asked["id"], asked["words"])):
                own = [held[w] for w in terms if w in held]
                if not own:
                    continue
                sums = np.zeros(len(ids))
                for at, weights in own:
                    sums[at] += weights
                # The best passages of a rare word show how much the others need.
                rare = min((at for at, _ in own if len(at) >= k), key=len, default=None)
                bar = 0.0 if rare is None else np.partition(sums[rare], -k)[-k] - 1e-6
                near = np.flatnonzero((sums > 0) & (sums >= bar))
                scores = np.round(sums[near], 6)
                best = foremost(np.zeros(len(near), "int8"), near, scores, k)
                out.append((np.full(len(best), question), ids[near[best]], scores[best]))
            at, passages, scores = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, "int64"), ids[:0], np.zeros(0))
            return pd.DataFrame({"query_id": asked["id"].to_numpy()[at], "passage_id": passages, "score": scores})

        return answer

    return load


def keyword_search(questions: DataFrame, pool: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, passage_id, score and rank of the ``k`` best passages for every question that share a word with it.

    ``questions`` has query_id and question, ``pool`` passage_id, title and text.
    Rare words count more, repeated ones ever less, and long passages less.
    Passages are dealt to shelves; each shelf sends on its ``k`` best for a
    question, so common words don't list all their passages for every question.
    """
    spark = pool.sparkSession
    path = scratch_path(spark, "word-postings")
    texts = pool.select("passage_id", F.concat(words(F.col("title")), words(F.col("text"))).alias("w"))
    texts.select("passage_id", F.size("w").alias("length"), F.explode_outer("w").alias("word")).groupBy("passage_id", "length", "word").agg(
        F.count(F.lit(1)).alias("f")
    ).write.parquet(path)
    postings = spark.read.parquet(path)
    n, mean = postings.select("passage_id", "length").distinct().agg(F.count(F.lit(1)), F.avg("length")).first()
    shelves = max(LEAST_SHELVES, -(-postings.count() // POSTINGS))
    found = postings.where(F.col("word").isNotNull())
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    asked = questions.select(F.col("query_id").alias("id"), F.array_distinct(words(F.col("question"))).alias("words"))
    rarity = F.log(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean)))
    # The postings are small as files only, too large to be sent whole to every task.
    weighed = asked.select(F.explode("words").alias("word")).distinct().join(held.hint("merge"), "word").join(found.hint("merge"), "word")
    weighed = weighed.select("word", F.struct("passage_id", weight.alias("s")).alias("p"), F.pmod(F.xxhash64("passage_id"), F.lit(shelves)).alias("shelf"))
    stock = weighed.groupBy("shelf", "word").agg(F.collect_list("p").alias("p"))
    stock = stock.select("shelf", F.lit(0).cast("long").alias("id"), "word", F.col("p.passage_id").alias("ids"), F.col("p.s").alias("weights"))
    everywhere = asked.select("id", "words", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))).alias("shelf"))
    best = search_shelves(stock, everywhere, best_on_shelf(k), "query_id long, passage_id long, score double")
    return top_k(best, ["query_id"], [F.col("score").desc(), F.col("passage_id").asc()], k)


def keyword_passage_search(spark: SparkSession, root: str) -> DataFrame:
    """The five best passages of the whole pool for every question by keywords, marked where gold."""
    samples = Tables(spark, root).qa_sample
    best = keyword_search(samples, pool_texts(samples))
    own = samples.select("query_id", F.explode("contexts").alias("c")).where("c.is_gold")
    gold = own.select("query_id", F.col("c.passage_id").alias("passage_id")).distinct().withColumn("is_gold", F.lit(True))
    marked = best.join(gold, ["query_id", "passage_id"], "left").withColumn("is_gold", F.coalesce("is_gold", F.lit(False)))
    return marked.select("query_id", F.col("rank").cast("int").alias("rank"), "passage_id", "score", "is_gold")


# --- the learned encoder ------------------------------------------------------------------------


def _buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of a text and how often it has each."""
    found = Counter(zlib.crc32(w.encode()) % BUCKETS for w in _WORD.findall((text or "").lower()))
    return np.fromiter(found, "int64", len(found)), np.fromiter(found.values(), "float64", len(found))


class LearnedEncoder:
    """Turns texts into vectors of one length; a text without any word becomes zeros."""

    def __init__(self, rarity: np.ndarray, directions: np.ndarray):
        self.rarity, self.directions = rarity, directions

    def row(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        at, counts = _buckets(text)
        weights = (1 + np.log(counts)) * self.rarity[at]
        return at, weights / max(float(np.sqrt(weights @ weights)), 1e-12)

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.directions.shape[1]), "float32")
        for i, text in enumerate(texts):
            at, weights = self.row(text)
            out[i] = weights @ self.directions[at]
        return out

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedEncoder:
        """The encoder that :func:`learn_encoder` saved at ``path``."""
        rarity, directions = np.zeros(BUCKETS), np.zeros((BUCKETS, DIMENSIONS), "float32")
        for r in spark.read.parquet(path).toLocalIterator():
            rarity[r.bucket], directions[r.bucket] = r.rarity, np.frombuffer(r.direction, "<f4")
        return cls(rarity, directions)


_BLOCKS = "block int, part binary"


def _put(m: np.ndarray, block: int, part: bytes) -> None:
    m[int(block) * BLOCK : (int(block) + 1) * BLOCK] = np.frombuffer(part, "<f4").reshape(BLOCK, DIMENSIONS)


def _blocks(m: np.ndarray, which: Iterable[int]) -> Iterator[pd.DataFrame]:
    for block in which:
        yield pd.DataFrame({"block": [block], "part": [m[block * BLOCK : (block + 1) * BLOCK].astype("<f4").tobytes()]})


def _orthonormal(parts: DataFrame) -> DataFrame:
    """Orthonormal basis of the sum of partial matrices; all come as blocks of rows.

    One task computes it: the matrix has the encoder's size, however large the corpus is.
    """

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(b, "<f4") for b in rows["part"]], axis=0, dtype="float64")
        return pd.DataFrame({"block": rows["block"].iloc[:1], "part": [total.astype("<f4").tobytes()]})

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((BUCKETS, DIMENSIONS))
        for rows in batches:
            for block, part in zip(rows["block"], rows["part"]):
                _put(sums, block, part)
        yield from _blocks(np.linalg.qr(sums)[0], range(BUCKETS // BLOCK))

    return parts.groupBy("block").applyInPandas(add, _BLOCKS).repartition(1).mapInPandas(turn, _BLOCKS)


def learn_encoder(texts: DataFrame, path: str, text: str = "text", seed: int = 7) -> None:
    """Learn an encoder from the column ``text`` alone and save it as a new Parquet table, one row per word bucket.

    The encoder has a row of DIMENSIONS numbers for each of BUCKETS word buckets,
    however large the corpus is.  It stays in files and tasks; the driver holds
    only the buckets' rarity.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select(F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS + 1, "int64")
        for rows in batches:
            for t in rows["text"]:
                held[_buckets(t)[0]] += 1
                held[BUCKETS] += 1
        yield pd.DataFrame({"bucket": np.flatnonzero(held), "n": held[held > 0]})

    n = np.zeros(BUCKETS + 1)
    for r in texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        n[r.bucket] = r.n
    rarity = np.log((n[BUCKETS] + 1) / (n[:BUCKETS] + 0.5))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every task gets the current directions first, then its texts; without any it draws the random ones to begin with."""
        own, total = None, np.zeros((BUCKETS, DIMENSIONS), "<f4")
        for rows in batches:
            for block, part, t in zip(rows["block"], rows["part"], rows["text"]):
                if own is None:
                    first = np.random.default_rng(seed).normal(size=(BUCKETS, DIMENSIONS)) if part is None else np.zeros((BUCKETS, DIMENSIONS), "float32")
                    own = LearnedEncoder(rarity, first)
                if part is not None:
                    _put(own.directions, block, part)
                    continue
                at, weights = own.row(t)
                total[at] += np.outer(weights, weights @ own.directions[at])
        yield from _blocks(total, np.flatnonzero(total.reshape(-1, BLOCK * DIMENSIONS).any(axis=1)))

    shares = int(n[BUCKETS] // TEXTS) + 1
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))
    dealt = texts.select(F.pmod(F.xxhash64("text"), F.lit(shares)).alias("share"), "text", F.lit(None).cast("int").alias("block"), F.lit(None).cast("binary").alias("part"))
    directions = None
    for _ in range(PASSES):
        rows = dealt if directions is None else dealt.unionByName(directions.withColumn("share", everywhere), allowMissingColumns=True)
        placed = rows.repartition(shares, "share").sortWithinPartitions(F.col("block").asc_nulls_last())
        made = scratch_path(spark, "encoder-directions")
        _orthonormal(placed.mapInPandas(multiply, _BLOCKS)).write.parquet(made)
        directions = spark.read.schema(_BLOCKS).parquet(made)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, part in zip(rows["block"], rows["part"]):
                at = np.arange(block * BLOCK, (block + 1) * BLOCK)
                yield pd.DataFrame({"bucket": at, "rarity": rarity[at], "direction": [d.tobytes() for d in np.frombuffer(part, "<f4").reshape(BLOCK, DIMENSIONS)]})

    # Several small files: whoever loads the encoder gets it in parts.
    directions.repartition(16, "block").mapInPandas(buckets, "bucket int, rarity double, direction binary").write.parquet(path)


def search_with_encoder(samples: DataFrame, encoder: LearnedEncoder, k: int = TOP) -> DataFrame:
    """The ``k`` nearest passages of the whole pool for every question by cosine of the encoder's vectors.

    Each different text is encoded once, so equal passages have equal scores.
    Texts without a word take no part.
    """
    shared = samples.sparkSession.sparkContext.broadcast(encoder)
    encoded = lambda df, column: embed_text(df, column, lambda texts: shared.value(texts))
    pool = pool_texts(samples).groupBy(F.concat_ws("\n", F.coalesce("title", F.lit("")), F.coalesce("text", F.lit(""))).alias("t"))
    passages = encoded(pool.agg(F.collect_list("passage_id").alias("ids")), "t").select(F.explode("ids").alias("passage_id"), "vector")
    # The search takes samples: passages come as candidates of one without a question.
    listed = passages.select(
        F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("array<float>").alias("query_vec_a"), F.array(F.struct("passage_id", F.col("vector").alias("vec_a"))).alias("contexts")
    )
    asked = encoded(samples.select("query_id", "question"), "question").select("query_id", F.col("vector").alias("query_vec_a"))
    return nearest_passages(listed.unionByName(asked.withColumn("contexts", F.expr("cast(array() as array<struct<passage_id: bigint, vec_a: array<float>>>)"))), k)


def learned_passage_search(spark: SparkSession, root: str, encoder_path: str | None = None) -> DataFrame:
    """Learn an encoder from all passages, save it, and search the pool with the saved one.

    ``encoder_path`` is a new folder for the encoder (default: one below the
    checkpoint folder); :meth:`LearnedEncoder.load` encodes new texts from there.
    """
    samples = Tables(spark, root).qa_sample
    path = encoder_path or scratch_path(spark, "passage-encoder")
    texts = pool_texts(samples).select(F.concat_ws("\n", "title", "text").alias("text")).distinct()
    learn_encoder(texts, path)
    return search_with_encoder(samples, LearnedEncoder.load(spark, path))
