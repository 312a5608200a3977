"""The language stage corrects and fills in labels, and drops texts without a letter."""

from __future__ import annotations

import random

from parcelmart.llm import stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(syllables: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(3)) for _ in range(80))


def test_sure_predictions_overrule_labels(spark):
    spoken = {"xa": "ka to ri mu", "xb": "sch pfl en gr"}
    rows = [(i, made_up(spoken[lang], i), lang, None, 1) for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    # One wrong label, one missing, and a text that no language can be told of.
    rows += [(1000, made_up(spoken["xa"], 1000), "xb", None, 1), (1001, made_up(spoken["xb"], 1001), None, None, 1), (1002, "12 + 3", "xa", None, 1)]
    kept = {r.doc_id: r.lang for r in stages.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: ("xa", "xb")[i % 2] for i in range(300)} | {1000: "xa", 1001: "xb"}
