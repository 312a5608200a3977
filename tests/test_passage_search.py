"""The learned encoder: how well it finds gold passages, and what it does with other texts."""

import os
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parcelmart.plans.embedding import HashingEncoder
from parcelmart.plans.passage_search import LearnedEncoder, keyword_passage_search, learned_passage_search, search_with_encoder
from parcelmart.sources.tables import Tables


def recall(samples, found):
    """Mean share of a question's gold passages among those found, for questions that have any."""
    own = samples.select("query_id", F.explode("contexts").alias("c")).where("c.is_gold").select("query_id", F.col("c.passage_id").alias("passage_id")).distinct()
    per = own.join(found.select("query_id", "passage_id", F.lit(1).alias("hit")), ["query_id", "passage_id"], "left").groupBy("query_id")
    return per.agg((F.count("hit") / F.least(F.lit(5), F.count(F.lit(1)))).alias("r")).agg(F.avg("r")).first()[0]


def test_learned_search_beats_hashing_and_keeps_up_with_keywords(spark, data_root, tmp_path):
    root, path = os.path.join(data_root, "sf0.1"), str(tmp_path / "encoder")
    samples = Tables(spark, root).qa_sample
    found = learned_passage_search(spark, root, path)
    learned = recall(samples, found)
    hashed = recall(samples, search_with_encoder(samples, HashingEncoder(64)))
    keywords = recall(samples, keyword_passage_search(spark, root))
    print("recall: learned", learned, "hashed", hashed, "keywords", keywords)
    assert learned > hashed and learned >= keywords / 2

    # Texts never seen, odd ones included, without learning again.
    encoder = LearnedEncoder.load(spark, path)
    vectors = encoder(["a text never seen", None, "", "  !? ", "word " * 5000])
    assert vectors.shape == (5, 256) and np.isfinite(vectors).all() and not vectors[1:4].any()


def test_learning_needs_little_memory_beside_the_encoder_where_it_is_started(spark, tmp_path):
    # Made-up passages and questions.
    rows = [(q, f"word{q}", [(q * 10 + i, f"title {i}", f"word{q} text{i * q}", i == 0) for i in range(10)]) for q in range(8)]
    samples = spark.createDataFrame(rows, "query_id long, question string, contexts array<struct<passage_id: long, title: string, text: string, is_gold: boolean>>")
    samples.write.parquet(str(tmp_path / "qa_sample.parquet"))
    path = str(tmp_path / "encoder")
    tracemalloc.start()
    try:
        found = learned_passage_search(spark, str(tmp_path), path)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    encoder = LearnedEncoder.load(spark, path)
    assert peak < 2.5 * encoder.directions.astype("float32").nbytes
    assert np.allclose(encoder.directions.T @ encoder.directions, np.eye(256), atol=1e-4)
    assert {r.passage_id // 10 for r in found.where("rank = 1 and query_id = 3").collect()} == {3}


def test_keyword_search_sends_on_only_the_best_passages(spark, tmp_path):
    # Made-up passages: a word that all share, one of half of them, and rare ones.
    text = lambda i: "common " * (i % 7 + 1) + "half " * (i % 2) + f"rare{i // 3}"
    passages = [(i, None if i % 5 else "Common title", text(i)) for i in range(600)]
    asked = ["common", "Half common", "rare7 common?", "rare11 half rare12", "unknown", ""]
    rows = [(q, asked[q], [(*p, p[0] % 3 == 0) for p in passages[q * 100 : q * 100 + 100]]) for q in range(6)]
    samples = spark.createDataFrame(rows, "query_id long, question string, contexts array<struct<passage_id: long, title: string, text: string, is_gold: boolean>>")
    samples.write.parquet(str(tmp_path / "qa_sample.parquet"))
    found = keyword_passage_search(spark, str(tmp_path))

    terms = {i: f"{title or ''} {text}".lower().split() for i, title, text in passages}
    mean = np.mean([len(t) for t in terms.values()])
    n = Counter(w for t in terms.values() for w in set(t))
    rarity = {w: np.log(1 + (600 - c + 0.5) / (c + 0.5)) for w, c in n.items()}
    expected = []
    for q, question in enumerate(asked):
        own = set(question.lower().replace("?", "").split())
        score = lambda t: round(sum(rarity[w] * 2.2 * t.count(w) / (t.count(w) + 1.2 * (0.25 + 0.75 * len(t) / mean)) for w in own & set(t)), 6)
        best = sorted((-score(t), i) for i, t in terms.items() if own & set(t))[:5]
        expected += [(q, rank + 1, i, -s, i // 100 == q and i % 3 == 0) for rank, (s, i) in enumerate(best)]
    got = sorted(tuple(r) for r in found.collect())
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], atol=2e-6)
    # Scores are not summed over a row for each question and passage that share a word.
    assert "sum(" not in found._jdf.queryExecution().executedPlan().toString()
