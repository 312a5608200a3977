"""Retrieval evaluation of two text-embedding models over question/passage samples.

Each ``qa_sample`` row is a question with its candidate passages (``contexts``),
gold flags and stand-in vectors for a base model ``a`` and a challenger ``b``.
Everything runs as one job over all ``(model, query, passage)`` rows: cosine
scores and ranks are array expressions over a query's own candidates, inside
its row, and the metrics are grouped aggregates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart.functions.vectors import cosine, norm
from parcelmart.operators.reshape import top_k
from parcelmart.operators.shelves import LEAST_SHELVES, foremost, search_shelves
from parcelmart.session import reliable_checkpoint_dir, ship_package
from parcelmart.sources.tables import Tables

#: Models compared: (name, question-vector column, passage-vector field).
MODELS = (("a", "query_vec_a", "vec_a"), ("b", "query_vec_b", "vec_b"))
BASE, CHALLENGER = "a", "b"
#: Cut-off of the recall and top-passage reports.
TOP_K = 5
#: A title names the target entity only when it is shorter than this.
TARGET_TITLE_MAX = 20
#: Greatest size of the cluster centres that every executor gets for a nearest-passage search.
CENTRE_BYTES = 64 * 1024 * 1024
#: Greatest size of the vectors that a task of a nearest-passage search holds at once.
SHELF_BYTES = 64 * 1024 * 1024
#: Vectors and questions that are compared at once, and what rounding may take from a score.
PIECE, QUESTIONS, SLACK = 4096, 1000, 1e-6
#: Characters of a title shown in the top-passage report.
SHORT_TITLE = 50
#: Recall gain that alone justifies switching models.
RECALL_SWITCH_MARGIN = 0.05


# --- scores and ranks --------------------------------------------------------------


def ranked_candidates(samples: DataFrame) -> DataFrame:
    """One row per (model, query, context element) with its cosine ``score`` and ``rank``.

    Ranks are 1-based by score descending, ties by passage id, NULL scores
    last.  A sample holds all its candidates, so they are sorted inside its row
    and nothing is shuffled.  ``needle`` is the entity that the question asks for.
    """

    def ranked(model: str, question: str, vector: str) -> Column:
        def candidate(c: Column, pos: Column) -> Column:
            score = cosine(F.col(question), c[vector])
            return F.struct(
                score.isNull().alias("unknown"), (-score).alias("order"), c["passage_id"].alias("passage_id"), pos.alias("pos"),
                c["title"].alias("title"), c["is_gold"].alias("is_gold"), score.alias("score"),
            )

        return F.struct(F.lit(model).alias("model"), F.array_sort(F.transform("contexts", candidate)).alias("candidates"))

    models = samples.select("query_id", needle().alias("needle"), F.inline(F.array(*[ranked(*m) for m in MODELS])))
    rows = models.select("model", "query_id", "needle", F.posexplode("candidates").alias("place", "c"))
    return rows.select(
        "model", "query_id", "needle", "c.pos", "c.passage_id", "c.title", "c.is_gold", "c.score", (F.col("place") + 1).alias("rank")
    )


def candidate_scores(spark: SparkSession, root: str) -> DataFrame:
    return ranked_candidates(Tables(spark, root).qa_sample).select("model", "query_id", "passage_id", "is_gold", "score")


def candidate_ranks(spark: SparkSession, root: str) -> DataFrame:
    return ranked_candidates(Tables(spark, root).qa_sample).select("model", "query_id", "passage_id", "is_gold", "score", "rank")


def top_k_passages(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The best ``k`` passages per query and model, marked gold or distractor."""
    r = ranked_candidates(Tables(spark, root).qa_sample).filter(F.col("rank") <= F.lit(k))
    marker = F.when(F.col("is_gold"), F.lit("[GOLD]")).otherwise(F.lit("[DIST]"))
    return r.select(
        "model", "query_id", "rank", "passage_id", marker.alias("marker"),
        F.substring("title", 1, SHORT_TITLE).alias("short_title"), "score",
    )


# --- per-query metrics -----------------------------------------------------------------


def needle() -> Column:
    """The first entity of the first sub-question, lower-cased."""
    return F.lower(F.get(F.get(F.col("sub_questions"), 0)["entities"], 0))


def best_target() -> Column:
    """Aggregate: rank and score of the best candidate whose short title contains the needle."""
    hit = F.lower("title").contains(F.col("needle")) & (F.length("title") < F.lit(TARGET_TITLE_MAX))
    return F.min(F.when(hit, F.struct("rank", "score")))


def target_ranks_of(samples: DataFrame) -> DataFrame:
    """Rank and score of the target passage per model and query that names an entity."""
    best = ranked_candidates(samples).filter(F.col("needle").isNotNull()).groupBy("model", "query_id").agg(best_target().alias("_best"))
    return best.select("model", "query_id", F.col("_best.rank").alias("target_rank"), F.col("_best.score").alias("target_score"))


def target_rank(spark: SparkSession, root: str) -> DataFrame:
    return target_ranks_of(Tables(spark, root).qa_sample)


def query_metrics_of(ranked: DataFrame, k: int = TOP_K) -> DataFrame:
    """Gold count, recall@k, gold-minus-distractor score separation and target rank per model and query."""
    gold = F.coalesce(F.col("is_gold"), F.lit(False))
    agg = ranked.groupBy("model", "query_id").agg(
        F.count_if(gold).cast("int").alias("gold"),
        F.count_if(~gold).alias("_others"),
        F.count_if(gold & (F.col("rank") <= F.lit(k))).alias("_hits"),
        F.avg(F.when(gold, F.col("score"))).alias("_gold_mean"),
        F.avg(F.when(~gold, F.col("score"))).alias("_other_mean"),
        best_target()["rank"].alias("target_rank"),
    )
    return agg.select(
        "model", "query_id", "gold",
        F.when(F.col("gold") > 0, F.col("_hits") / F.col("gold")).alias("recall_at_5"),
        (F.col("_gold_mean") - F.col("_other_mean")).alias("separation"),
        "_others", "target_rank",
    )


def query_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = query_metrics_of(ranked_candidates(Tables(spark, root).qa_sample))
    return m.select("model", "query_id", "gold", "recall_at_5", "separation")


# --- model-level comparison ---------------------------------------------------------------


def macro_metrics_of(metrics: DataFrame) -> DataFrame:
    """Plain means of recall and separation per model over evaluable queries.

    A query is evaluable for a model when it has gold and non-gold candidates
    and both metrics are known.
    """
    ok = (
        (F.col("gold") > 0) & (F.col("_others") > 0)
        & F.col("recall_at_5").isNotNull() & F.col("separation").isNotNull()
    )
    return metrics.filter(ok).groupBy("model").agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("recall_at_5").alias("mean_recall"),
        F.avg("separation").alias("mean_separation"),
    )


def model_macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    return macro_metrics_of(query_metrics_of(ranked_candidates(Tables(spark, root).qa_sample)))


def compare_models_of(samples: DataFrame) -> DataFrame:
    """Per query: base minus challenger target rank, the challenger's votes and verdict."""
    rows = query_metrics_of(ranked_candidates(samples))

    def pick(model: str, col: str) -> Column:
        return F.max(F.when(F.col("model") == F.lit(model), F.col(col))).alias(f"{col}_{model}")

    wide = rows.groupBy("query_id").agg(
        *[pick(m, c) for m in (BASE, CHALLENGER) for c in ("target_rank", "separation", "recall_at_5")]
    )

    def vote(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("int")

    votes = (
        vote(F.col(f"target_rank_{CHALLENGER}") < F.col(f"target_rank_{BASE}"))
        + vote(F.col(f"separation_{CHALLENGER}") > F.col(f"separation_{BASE}"))
        + vote(F.col(f"recall_at_5_{CHALLENGER}") > F.col(f"recall_at_5_{BASE}"))
    )
    return wide.select(
        "query_id",
        (F.col(f"target_rank_{BASE}") - F.col(f"target_rank_{CHALLENGER}")).cast("int").alias("rank_change"),
        votes.cast("int").alias("votes"),
        (votes >= F.lit(2)).alias("challenger_wins"),
    )


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    return compare_models_of(Tables(spark, root).qa_sample)


def with_entities(samples: DataFrame) -> DataFrame:
    """Samples whose first sub-question has a non-empty entity list."""
    ents = F.get(F.col("sub_questions"), 0)["entities"]
    return samples.filter(F.coalesce(F.size(ents), F.lit(-1)) > F.lit(0))


def recommendation_of(samples: DataFrame) -> DataFrame:
    """One row: macro metrics of both models, their deltas and ``switch`` or ``keep``."""
    macro = macro_metrics_of(query_metrics_of(ranked_candidates(with_entities(samples))))

    def pick(model: str, col: str, name: str) -> Column:
        return F.max(F.when(F.col("model") == F.lit(model), F.col(col))).alias(name)

    one = macro.agg(
        pick(BASE, "mean_recall", "recall_a"), pick(CHALLENGER, "mean_recall", "recall_b"),
        pick(BASE, "mean_separation", "separation_a"), pick(CHALLENGER, "mean_separation", "separation_b"),
        pick(BASE, "queries", "queries_a"), pick(CHALLENGER, "queries", "queries_b"),
    )
    rd = F.col("recall_b") - F.col("recall_a")
    sd = F.col("separation_b") - F.col("separation_a")
    switch = F.coalesce((rd > 0) & (sd > 0), F.lit(False)) | F.coalesce(rd > F.lit(RECALL_SWITCH_MARGIN), F.lit(False))
    return one.select(
        "recall_a", "recall_b", "separation_a", "separation_b",
        F.coalesce(F.col("queries_a"), F.lit(0)).cast("bigint").alias("queries_a"),
        F.coalesce(F.col("queries_b"), F.lit(0)).cast("bigint").alias("queries_b"),
        rd.alias("recall_delta"), sd.alias("separation_delta"),
        F.when(switch, F.lit("switch")).otherwise(F.lit("keep")).alias("recommend"),
    )


def retrieval_eval(spark: SparkSession, root: str) -> DataFrame:
    """Two-model retrieval comparison over all samples with an entity query."""
    return recommendation_of(Tables(spark, root).qa_sample)


def entity_query(spark: SparkSession, root: str) -> DataFrame:
    """Entity query text of each sample: its first sub-question's entities joined by spaces."""
    s = with_entities(Tables(spark, root).qa_sample)
    ents = F.get(F.col("sub_questions"), 0)["entities"]
    return s.select("query_id", F.array_join(ents, " ").alias("query_text"))


# --- approximate nearest passages over the whole pool ---------------------------------------


def passage_pool(samples: DataFrame, vec_field: str = "vec_a") -> DataFrame:
    """Distinct passages with the vector of their first listing (by query id, then position)."""
    e = samples.select("query_id", F.posexplode("contexts").alias("pos", "c"))
    first = e.groupBy(F.col("c.passage_id").alias("passage_id")).agg(
        F.min(F.struct("query_id", "pos", F.col(f"c.{vec_field}").alias("vec"))).alias("_first")
    )
    return first.select("passage_id", F.col("_first.vec").alias("vec"))


def centre_ranker(spark: SparkSession, centers: np.ndarray, top: int, sizes: np.ndarray | None = None, least: int = 0):
    """Arrow UDF: ids of the centres with the greatest dot product, best first.

    Gives ``top`` centres, or as many more as hold ``least`` vectors together by
    ``sizes``.  Vectors of another length get one id of their own per length,
    below zero.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast((np.ascontiguousarray(centers, dtype=np.float64), sizes))
    dim = centers.shape[1]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def rank_centres(units: pd.Series) -> pd.Series:
        m, held = shared.value
        out = []
        for u in units:
            if u is None or len(u) != dim:
                out.append([-1 if u is None else -1 - len(u)])
                continue
            order = np.argsort(-(m @ np.asarray(u, dtype=np.float64)), kind="stable")
            n = top if held is None else max(top, int(np.searchsorted(np.cumsum(held[order]), least)) + 1)
            out.append(order[:n].tolist())
        return pd.Series(out)

    return rank_centres


def nearest_on_shelf(k: int):
    """Search of one shelf of vectors: the ``k`` nearest by cosine for each question, none below its ``bar``.

    The vectors of a cluster are compared with many questions at once, but only
    with those that can find a near enough one there: no vector of a cluster is
    closer than its centre's angle less the cluster's radius.
    """

    def units(vectors: pd.Series) -> np.ndarray:
        m = np.stack(vectors.to_numpy()).astype("float64")
        return m / np.linalg.norm(m, axis=1, keepdims=True)

    def load(stock: pd.DataFrame):
        stock = stock.sort_values("cluster", kind="stable")
        ids, vectors, cluster = stock["id"].to_numpy(), units(stock["vec"]), stock["cluster"].to_numpy()
        cuts = np.flatnonzero(np.diff(cluster)) + 1
        pieces = []
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            for at in range(start, end, PIECE):
                m = vectors[at : min(end, at + PIECE)]
                centre = m.mean(axis=0)
                centre /= max(np.linalg.norm(centre), 1e-300)
                pieces.append((ids[at : at + len(m)], m, centre, np.arccos(np.clip((m @ centre).min(), -1, 1))))
        centres, radii = np.array([p[2] for p in pieces]), np.array([p[3] for p in pieces])

        def answer(asked: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([some(asked.iloc[at : at + QUESTIONS]) for at in range(0, len(asked), QUESTIONS)])

        def some(asked: pd.DataFrame) -> pd.DataFrame:
            q, bar = units(asked["vec"]), asked["bar"].to_numpy("float64") - SLACK
            closest = np.cos(np.maximum(np.arccos(np.clip(q @ centres.T, -1, 1)) - radii, 0)) + SLACK
            best = (np.zeros(0, "int64"), ids[:0], np.zeros(0))
            for i in np.argsort(-closest.max(axis=0)):
                own, m = pieces[i][:2]
                able = np.flatnonzero(closest[:, i] >= bar)
                scores = q[able] @ m.T
                near = scores >= bar[able, None]
                many = np.flatnonzero(near.sum(axis=1) > k)
                if len(many):
                    bar[able[many]] = np.partition(scores[many], -k, axis=1)[:, -k] - SLACK
                    near[many] = scores[many] >= bar[able[many], None]
                row, col = np.nonzero(near)
                if len(row):
                    # Summed one by one, so equal vectors have equal scores.
                    exact = np.concatenate([(q[able[row[s : s + PIECE]]] * m[col[s : s + PIECE]]).sum(axis=1) for s in range(0, len(row), PIECE)])
                    best = tuple(np.concatenate(x) for x in zip(best, (able[row], own[col], exact)))
                    kept = foremost(*best, k)
                    best = tuple(x[kept] for x in best)
            return pd.DataFrame({"query_id": asked["id"].to_numpy()[best[0]], "passage_id": best[1], "score": best[2]})

        return answer

    return load


def nearest_passages(samples: DataFrame, k: int = TOP_K, clusters: int | None = None, probes: int = 16, iterations: int = 5, seed: int = 7) -> DataFrame:
    """The ``k`` nearest pool passages per query by base-model cosine (inverted file).

    The whole pool is clustered with k-means on unit vectors into ``clusters``
    groups (default: the square root of the pool's size), at most as many as
    ``CENTRE_BYTES`` can hold the centres of.  Each query first looks into the
    ``probes`` clusters whose centres are closest, and more where these hold
    fewer than ``k`` passages.  The ``k``-th score found there is its bar: then
    every cluster whose radius allows a passage above it is searched, so none is missed.
    Vectors are compared with vectors of their own length only.

    What is sent between tasks grows with the queries and the pool, not with their pairs.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = samples.sparkSession
    reliable_checkpoint_dir(spark)
    usable = lambda vec: (F.size(vec) > 0) & (norm(vec) > 0)
    pool = passage_pool(samples).filter(usable(F.col("vec"))).checkpoint(eager=True)
    lengths = pool.groupBy(F.size("vec").alias("dim")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dim").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, passage_id bigint, score double")
    dim = lengths["dim"]
    c = max(1, min(clusters or int(math.sqrt(lengths["n"])), CENTRE_BYTES // (8 * dim)))
    km = KMeans(k=c, seed=seed, maxIter=iterations, initMode="random", featuresCol="features", distanceMeasure="cosine")
    model = km.fit(pool.filter(F.size("vec") == dim).select(array_to_vector("vec").alias("features")))
    centers = np.array([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    assigned = pool.select(F.col("passage_id").alias("id"), "vec", F.get(centre_ranker(spark, centers, 1)(F.col("vec")), 0).alias("cluster")).checkpoint(eager=True)

    # Shelves of equal size hold whole clusters one after another; vectors of another length have shelves of their own.
    sizes, places, spans, shelf = np.zeros(len(centers), "int64"), [], {}, 0
    counts = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    for length in [dim, *(-1 - i for i in counts if i < 0)]:
        members = sorted(i for i in counts if (i >= 0 if length == dim else i == -1 - length))
        total, before = sum(counts[i] for i in members), 0
        room = max(1, min(SHELF_BYTES // (8 * length), -(-total // LEAST_SHELVES)))
        for i in members:
            places.append((i, counts[i], shelf * room + before, room, SHELF_BYTES // (8 * length)))
            before += counts[i]
        spans[length] = (shelf, shelf + (total - 1) // room)
        shelf = spans[length][1] + 1
    for i, n in counts.items():
        if i >= 0:
            sizes[i] = n
    listed = spark.createDataFrame(places, "cluster int, n long, before long, room long, most long")
    placed = assigned.join(F.broadcast(listed), "cluster").withColumn("place", F.pmod(F.xxhash64("id"), F.col("n")))
    ranges = F.broadcast(spark.createDataFrame([(d, *s) for d, s in spans.items()], "dim int, first long, last long"))

    answers = "query_id long, passage_id long, score double"
    queries = samples.select(F.col("query_id").alias("id"), F.col("query_vec_a").alias("vec")).filter(usable(F.col("vec")))
    probed = queries.select("id", "vec", F.lit(-1.0).alias("bar"), F.explode(centre_ranker(spark, centers, probes, sizes, k)(F.col("vec")).cast("array<long>")).alias("shelf"))
    # The bar may come from a part of a very large cluster.
    sampled = placed.filter(F.col("place") < F.col("most")).select("id", "vec", "cluster", F.col("cluster").cast("long").alias("shelf"))
    first = search_shelves(sampled, probed, nearest_on_shelf(k), answers)
    bars = top_k(first, ["query_id"], [F.col("score").desc()], k).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))

    spread = queries.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(-1.0))).join(ranges, F.size("vec") == F.col("dim"))
    everywhere = spread.select("id", "vec", "bar", F.explode(F.sequence("first", "last")).alias("shelf"))
    shelved = placed.select("id", "vec", "cluster", F.floor((F.col("before") + F.col("place")) / F.col("room")).cast("long").alias("shelf"))
    found = search_shelves(shelved, everywhere, nearest_on_shelf(k), answers)
    best = top_k(found, ["query_id"], [F.col("score").desc(), F.col("passage_id").asc()], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "passage_id", "score")


def nearest_passages_approx(spark: SparkSession, root: str) -> DataFrame:
    return nearest_passages(Tables(spark, root).qa_sample)
