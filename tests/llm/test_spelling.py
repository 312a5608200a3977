"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random

from parcelmart.llm import spelling
from parcelmart.llm.spelling import corpus_words, frequent_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(n: dict[str, int]) -> dict:
    near = {w: [v for v in n if v != w and one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def made_up_words() -> dict[str, int]:
    rng = random.Random(5)
    n = {"b" * 300: 40, "b" * 301: 2}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(7, 9)))
        for _ in range(6):
            n[word] = rng.choice([2, 3, 30, 400, 5000])
            at, kind = rng.randrange(len(word)), rng.random()
            word = word[:at] + ("" if kind < 0.3 and len(word) > 7 else rng.choice("abcé")) + word[at + (kind < 0.7) :]
    return {w: k for w, k in n.items() if len(w) >= 7}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    n = made_up_words()
    words = spark.createDataFrame([(w, k, "x") for w, k in n.items()] + [(None, 5, "x"), ("short", 5, "x")], "word string, n int, form string")
    assert {r.word: tuple(r)[1:] for r in spelling_variants(spark, words).collect()} == expected(n)
    # Blocks that are split into parts find the same.
    monkeypatch.setattr(spelling, "LARGEST_BLOCK", 7)
    assert {r.word: tuple(r)[1:] for r in spelling_variants(spark, words).collect()} == expected(n)
    assert spelling_variants(spark, words.limit(0)).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Über-GARTENbau2gartenbau Éclairs", 1), ("gartenbau Éclairs", 2), (None, 3), ("", 4)]
    words = frequent_words(corpus_words(spark.createDataFrame(texts, "text string, id long")))
    assert {tuple(r) for r in words.collect()} == {("gartenbau", 3), ("Éclairs", 2)}
