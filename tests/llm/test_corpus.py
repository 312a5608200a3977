"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from parcelmart.llm import bpe, decontamination, graphs, language, near_duplicates, quality_pairs, quality_rules, repeats, stages, token_counts, toxicity, urls

#: Made-up texts with the odd cases: null, empty, blank, one word, no letter, repeated, other scripts.
ODD = [None, "", "  \n ", "word", "12 34 !!", "same same same same", "same same same same", "Größe  é中文 😀\t x'll", "a" * 3000]


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Made-up words, each vocabulary of its own spelling."""
    rng = random.Random(seed)
    return " ".join("".join("bdfgklmnprst"[int(c)] + "aeiou"[int(c) % 5] for c in str(rng.randrange(vocabulary))) for _ in range(n))


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, score string, words int")


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_plain_bpe_and_decode_to_the_text(spark, ranks):
    texts = [*ODD, prose(1, 300), "  two  spaces \n\n and it's 2024's end "]
    own = bpe.TextEncoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.encoder.ranks, special_tokens={})
    rows = bpe.with_decoded(spark, bpe.with_tokens(spark, frame(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [plain.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    digests = bpe.token_digests(spark, frame(spark, texts), ranks).orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in digests] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_encoding_follows_appends_and_edits(ranks):
    encoder, rng = bpe.PrefixEncoder(ranks), random.Random(3)
    for seed in range(30):
        data = prose(seed, 40).encode()
        own = bpe.EditableEncoding(encoder, data)
        at = rng.randrange(len(data))
        own.replace(at, at + rng.randrange(9), b"the new")
        own.append(b"ing more")
        assert own.ids == bpe.EditableEncoding(encoder, own.data).ids
        assert encoder.decode(own.ids) == own.data


def test_context_totals(spark):
    lengths = [0, 3, 3, 5, 2000, 5000]
    rows = token_counts.context_totals(token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.truncated_total == sum(min(n, r.context_limit) for n in lengths)
        assert r.docs_longer == sum(n > r.context_limit for n in lengths)
        assert r.total_tokens == sum(lengths)


def test_language_model_on_held_out_texts(spark):
    alphabets = {"one": "abcdef", "two": "ghijkl", "three": "äöüßmn"}
    rng = random.Random(4)
    rows = [(lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randrange(3, 90)))) for lang, letters in alphabets.items() for _ in range(60)]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = language.train_language_model(df.where(F.xxhash64("text") % 3 != 0))
    found = language.with_language(spark, df.where(F.xxhash64("text") % 3 == 0), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = language.with_language(spark, frame(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [not any(c.isalpha() for c in t or "") for t in ODD]
    assert language.train_language_model(df.limit(0)) is None


def rule_measures(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), len(b"".join(words).decode()), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark):
    texts = [*ODD, prose(5, 80), prose(6, 30, 3), "a b\na b\n# c\n\na b", prose(7, 60) + " |" * 30]
    rows = quality_rules.rule_report(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [rule_measures(t) for t in texts]
    assert [r.doc_id for r in rows if r.kept] == [len(ODD)]
    assert [r.doc_id for r in quality_rules.filter_by_rules(frame(spark, texts)).collect()] == [len(ODD)]


def test_contamination(spark):
    item, short = prose(8, 30), "rare words here"
    texts = [*ODD, prose(9, 50, 90000) + " " + item.upper() + ".", " ".join(item.split()[5:17]), " ".join(item.split()[5:18]), "so Rare, words - here!"]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (10, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contamination(spark, frame(spark, texts), items).collect()}
    n = len(ODD)
    assert [rows[i].n_hit for i in range(n + 4)] == [0] * n + [30, 0, 13, 3]
    assert rows[n].items_sha256 == hashlib.sha256(b"1,10").hexdigest() and rows[n + 3].n_items == 1
    assert decontamination.contamination(spark, frame(spark, texts), items.limit(0)).where("contaminated").isEmpty()
    near = decontamination.proximity_matches(frame(spark, ["here are rare and plain words", "rare x x x x x words here"]), items.where("item_id = 2"), 6)
    assert [(r.doc_id, r.item_id) for r in near.collect()] == [(0, 2)]


def test_contamination_by_repeated_and_unnamed_items(spark):
    passages = [prose(60 + k, 13, 90000) for k in range(4)]
    short = "rare words here"
    listed = [(1, passages[0]), (1, passages[0]), (2, passages[1]), (2, passages[2]), (None, passages[3]), (3, short), (3, short)]
    items = spark.createDataFrame(listed, "item_id long, text string")
    rows = decontamination.contamination(spark, frame(spark, [*passages, short]), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in rows] == [(13, 1, True)] * 3 + [(13, 0, True), (3, 1, True)]
    near = decontamination.proximity_matches(frame(spark, [*passages, short]), items, 13).distinct().collect()
    assert sorted((r.doc_id, r.item_id) for r in near) == [(0, 1), (1, 2), (2, 2), (3, None), (4, 3)]


def variants(seed: int) -> list[str]:
    """Originals with edited copies, made up."""
    rng, out = random.Random(seed), []
    for k in range(12):
        words = prose(seed * 100 + k, rng.randrange(5, 200), 5000).split()
        for _ in range(rng.randrange(1, 7)):
            own = list(words)
            for _ in range(rng.randrange(0, max(1, len(own) // 40) + 1)):
                own[rng.randrange(len(own))] = "edit"
            out.append(" ".join(own))
    return out


def near_duplicate_classes(texts, width, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize(("block", "small_side"), [(32_000_000, 1_000_000), (3_000, 0)])
def test_near_duplicates(spark, monkeypatch, block, small_side):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
    monkeypatch.setattr(graphs, "SMALL_SIDE", small_side)
    texts = ODD + variants(1)
    rows = near_duplicates.near_duplicates(spark, frame(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == near_duplicate_classes(texts, 4, 80)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)


def repeated_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    return [{i + k for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for k in range(length)} for d in data]


@pytest.mark.parametrize("segments", [20_000, 2])
def test_repeated_spans(spark, monkeypatch, segments):
    monkeypatch.setattr(repeats, "SEGMENTS", segments)
    shared = prose(20, 40)
    texts = [*ODD, *variants(2), *(prose(30 + k, 20) + shared[k : 150 + 3 * k] + prose(60 + k, 9) for k in range(12))]
    found = {r.doc_id: {b for s in r.spans for b in range(s.a, s.b)} for r in repeats.repeated_spans(spark, frame(spark, texts), length=60).collect()}
    assert [found.get(i, set()) for i in range(len(texts))] == repeated_bytes(texts, 60)


def repeated_word_bytes(texts, size):
    """Bytes covered by strings of ``size`` words that also start elsewhere, by comparing them all."""
    found, seen = [set() for _ in texts], {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
        for k in range(len(words) - size + 1):
            part = words[k : k + size]
            seen.setdefault(tuple(w.group() for w in part), []).append((i, part[0].start(), part[-1].end()))
    for places in seen.values():
        for i, a, b in places if len(places) > 1 else []:
            found[i].update(range(a, b))
    return found


@pytest.mark.parametrize("stretch", [1 << 17, 100])
def test_repeated_spans_of_words(spark, monkeypatch, stretch):
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    text = prose(5, 300)
    assert len(set(zip(text.split(), repeats.words_of(np.frombuffer(text.encode(), "uint8"))[0], strict=True))) == len(set(text.split()))
    shared = prose(21, 40).split()
    texts = [*ODD, *variants(3), *("\n ".join([prose(30 + k, 20), *shared[k : k + 9 + k % 4], prose(60 + k, 9)]) for k in range(12))]
    found = {r.doc_id: {b for s in r.spans for b in range(s.a, s.b)} for r in repeats.repeated_spans(spark, frame(spark, texts), length=4000, words=10).collect()}
    assert [found.get(i, set()) for i in range(len(texts))] == repeated_word_bytes(texts, 10)


def test_search_by_bytes_and_words_shuffles_the_texts_once(spark, monkeypatch):
    plans, store, limit = [], repeats.stored, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)

    def stored(session, df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(session, df, name)

    monkeypatch.setattr(repeats, "stored", stored)
    monkeypatch.setattr(repeats, "SMALL_SIDE", 0)
    spark.conf.set(limit, "-1")
    try:
        texts = [*ODD, *variants(4)]
        found = {r.doc_id: {b for s in r.spans for b in range(s.a, s.b)} for r in repeats.repeated_spans(spark, frame(spark, texts), length=60, words=10).collect()}
    finally:
        spark.conf.set(limit, before)
    by_bytes, by_words = repeated_bytes(texts, 60), repeated_word_bytes(texts, 10)
    assert [found.get(i, set()) for i in range(len(texts))] == [a | b for a, b in zip(by_bytes, by_words, strict=True)]
    assert sum(bool(re.search(r"Exchange hashpartitioning\(doc_id[^\n]*\n[^\n]*text#", p)) for p in plans) == 1


def test_stage_cuts_repeated_passages_of_few_bytes(spark):
    passage = prose(22, 55, 90)
    assert len(passage) < repeats.LENGTH
    own = [prose(70 + k, 30, 90_000) for k in range(4)]
    rows = [(k, f"{t} {passage if k else prose(80, 55, 90_000)} {t[::-1]}", "x", "y", 0) for k, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in stages.cut_repeated_passages(spark, docs).collect()}
    assert kept == {0: rows[0][1]} | {k: f"{own[k]}  {own[k][::-1]}" for k in (1, 2, 3)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults in made-up prose.
    rng = random.Random(6)
    rows = []
    for k in range(400):
        words = prose(1000 + k, 60, 100_000).split()
        for _ in range(5 if k % 4 == 0 else 0):
            words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit", "scoundrel"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df.where("doc_id % 3 > 0"))
    found = toxicity.with_toxicity(spark, df.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.9
    odd = toxicity.with_toxicity(spark, frame(spark, ODD), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert toxicity.train_toxicity_model(df.where("toxic = 0")) is None


def test_toxicity_of_a_stem_with_changing_endings(spark):
    # Made-up prose: most toxic texts share three insults, the others only a stem.
    rows = []
    for k in range(600):
        rng, words = random.Random(k), prose(2000 + k, 60, 100_000).split()
        for _ in range(5 if k % 4 == 0 else 0):
            words[rng.randrange(60)] = "schurk" + prose(rng.random(), 1) if k % 16 == 0 else rng.choice(["blockhead", "nitwit", "scoundrel"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df.where("doc_id % 3 > 0"))
    found = toxicity.with_toxicity(spark, df.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.predicted for r in found if r.doc_id % 16 == 0]) > 0.9
    assert np.mean([r.predicted for r in found if not r.toxic]) < 0.05


def test_quality_preferences_on_held_out_texts(spark):
    rows = [(k, prose(k, 70) if k % 3 else " | ".join(prose(k, 40).upper().split()), int(k % 3 > 0)) for k in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_pairs.train_preferences(df.where("doc_id % 4 > 0"))
    found = quality_pairs.with_quality(df.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95
    assert quality_pairs.with_quality(frame(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)
    assert quality_pairs.train_preferences(df.limit(0)) is None


def test_url_verdicts(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"),
        "https://example.net/de/": ("example.net", "/de/", "net/"),
        "https://badexample.com/de/1": ("badexample.com", "/de/1", None),
        "https://x.example.com/de/1#top": ("x.example.com", "/de/1", "example.com/de/"),
        "https://some.org/fr/a://b/c": ("some.org", "/fr/a://b/c", "org/fr/"),
        "no scheme/net/": ("", "", None),
        "http://net": ("net", "", None),
        None: ("", "", None),
    }
    rows = {r.url: r for r in urls.judge_urls(spark.createDataFrame([(u, "x") for u in cases], "url string, host string")).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in rows.items()} == cases
    assert all(r.verdict == urls.RULES[r.rule] for r in rows.values() if r.rule) and all(r.verdict in ("allow", "block") for r in rows.values())


def test_stages_take_odd_and_empty_tables(spark, ranks):
    texts = [*ODD, *variants(3)]
    docs = frame(spark, texts).select("*", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("n_chars"), F.lit(1).alias("_key"))
    docs = docs.unionByName(docs.limit(12)).unionByName(docs.limit(12).withColumn("doc_id", F.lit(None).cast("long")))
    items = spark.createDataFrame([(1, texts[-1])], "item_id long, text string")
    for rows in (docs, docs.limit(0)):
        known = stages.keep_known_languages(spark, rows)
        single = stages.drop_near_duplicates(spark, known)
        cut = stages.cut_repeated_passages(spark, single)
        clean = stages.drop_contaminated(spark, cut, items)
        assert known.columns == single.columns == cut.columns == clean.columns == list(stages.COLUMNS)
        assert single.count() <= known.count()
        assert stages.encode(spark, clean, ranks).where("not exact").isEmpty()
