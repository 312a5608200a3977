"""Quality rules as a short-circuit cascade of column expressions.

Each rule rejects a text by one measure.  The cascade runs every rule on a
small sample first, notes what it costs and how many texts it rejects, and then
asks the rules in the order of rejections per cost: a text that one rule rejects
never reaches the next.  All rules and measures are built-in functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import let
from parcelmart.sources.tables import read_table

#: Blanks between words, and the symbols that count as noise.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Texts on which costs and rejections are estimated.
SAMPLE = 300


def words_of(text: Column) -> Column:
    """The words of a text, in order (null: none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def n_symbols(text: Column) -> Column:
    """How many characters of SYMBOLS the text has."""
    whole = F.coalesce(text, F.lit(""))
    return (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(words: Column, window: int = 3) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts where a hash repeats
    are sorted to find the repeats' positions; a word counts once.
    """

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - window + 1)
        return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(window)]))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
            found = F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(found, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            gap = lambda x, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - x, F.lit(window)))
            return F.aggregate(F.transform(starts, gap), F.lit(0), lambda a, x: a + x)

        return let(let(placed, repeats), total)

    def count(w: Column) -> Column:
        return F.when(F.size(w) <= window, 0).otherwise(
            let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return let(words, count).cast("long")


#: Measures by name, computed from the text and from its words (column ``_words``).
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.char_length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: n_symbols(text),
    "n_dup_lines": lambda text, words: n_dup_lines(text),
    "n_repeat_words": lambda text, words: n_repeat_words(words),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text where ``fails`` holds over the named measures."""

    name: str
    measures: tuple[str, ...]
    fails: Callable[[dict[str, Column]], Column]


RULES = (
    Rule("few_words", ("n_words",), lambda m: m["n_words"] < 50),
    Rule("repeated_windows", ("n_words", "n_repeat_words"), lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("word_length", ("n_words", "word_chars"), lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"])),
    Rule("symbols", ("n_words", "n_symbols"), lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", ("n_words", "n_dup_lines"), lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
)


def order_rules(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """Rules by rejections per second on the first ``sample`` rows, the best first.

    The order changes how much work the cascade does, never its verdicts.
    """
    rows = df.select(F.col(text).alias("text")).limit(sample).cache()
    rows.count()
    gains = []
    for rule in rules:
        parts = {m: MEASURES[m](F.col("text"), words_of(F.col("text"))) for m in rule.measures}
        began = time.perf_counter()
        rejected = rows.where(rule.fails(parts)).count()
        gains.append((-rejected / (time.perf_counter() - began), rule.name))
    rows.unpersist()
    by_name = {r.name: r for r in rules}
    return [by_name[name] for _, name in sorted(gains)]


def rejected_by(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """Name of the first rule in the cascade that rejects a text; null if none does."""
    verdict = F.when(rules[0].fails(measures), rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(rule.fails(measures), rule.name)
    return verdict


def filter_by_rules(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` that pass all rules; measures behind a rejecting rule are never computed."""
    measures = {name: build(F.col(text), words_of(F.col(text))) for name, build in MEASURES.items()}
    return df.where(rejected_by(order_rules(df, text, rules), measures).isNull())


def rule_report(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add all measures, base_failed, rejected_by and kept to every row.

    base_failed: under 50 words, or over half of the words in repeated windows.
    Null and empty texts have no words and are rejected.
    """
    ordered = order_rules(df, text, rules)
    out = df.withColumn("_words", words_of(F.col(text)))
    out = out.withColumns({name: build(F.col(text), F.col("_words")) for name, build in MEASURES.items()}).drop("_words")
    measures = {name: F.col(name) for name in MEASURES}
    base = [r.fails(measures) for r in RULES if r.name in ("few_words", "repeated_windows")]
    out = out.withColumns({"base_failed": base[0] | base[1], "rejected_by": rejected_by(ordered, measures)})
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    report = rule_report(read_table(spark, root, "documents").select("doc_id", "text"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")
