"""A quality score learned from preferences between pairs of texts.

The Bradley-Terry model says that one text is preferred to another with a
probability that depends on the difference of their scores.  With scores linear
in a text's features, logistic regression on feature differences finds them.
The cut between good and poor is then a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import LOWER, UPPER, fit_logistic, held_out, labelled_sample
from parcelmart.llm.quality_rules import SYMBOLS, words_of
from parcelmart.sources.tables import read_table

#: Labelled texts of each class to learn from, and preference pairs drawn among them.
TEXTS_PER_CLASS, PAIRS = 5_000, 50_000
#: Texts at the chosen quantile get this score; from there on they are predicted good.
THRESHOLD = 0.7


def features(text: Column) -> dict[str, Column]:
    """Measures of a text, each defined for null and empty texts too (as for no words)."""
    whole = F.coalesce(text, F.lit(""))
    words = words_of(text)
    chars, n_words = F.greatest(F.char_length(whole), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    share = lambda letters: (F.char_length(whole) - F.char_length(F.translate(whole, letters, ""))) / chars
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_length": F.log1p(chars / n_words),
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "symbols": F.sqrt(share(SYMBOLS)),
        "capitals": F.sqrt(share(UPPER)),
        "small_letters": share(LOWER),
        "marks": F.sqrt(share("!?;:()[]{}\"'/\\=+_~^@")),
        "lines": F.sqrt(share("\n")),
    }


@dataclass
class PreferenceModel:
    """Linear scores: ``weights`` over the features, shifted so that the cut lies at 0."""

    weights: dict[str, float]
    cut: float

    def strength(self, x: dict[str, Column]) -> Column:
        """How far a text lies above the cut, in the model's own measure."""
        return sum((F.lit(w) * x[name] for name, w in self.weights.items()), F.lit(-self.cut))

    def score(self, x: dict[str, Column]) -> Column:
        """0 to 1, THRESHOLD at the cut."""
        return 1 / (1 + F.exp(-(self.strength(x) + F.lit(float(np.log(THRESHOLD / (1 - THRESHOLD)))))))


def train_preferences(docs: DataFrame, labels: DataFrame | None = None, label: str = "quality", seed: int = 7) -> PreferenceModel | None:
    """Learn from pairs of one good (1) and one poor (0) text; None unless both occur.

    ``docs`` has doc_id and text, ``labels`` (default: ``docs`` itself) doc_id
    and ``label``.  The weights come from up to TEXTS_PER_CLASS texts of each
    class in the order of a hash of their content.  The cut is the quantile of
    all labelled texts' scores that leaves as large a share below it as are
    labelled poor.
    """
    known = (docs if labels is None else labels).where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    x = features(F.col("text"))
    rows = labelled_sample(docs, known, "y", TEXTS_PER_CLASS).select("y", *[c.alias(n) for n, c in x.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the draws below must not depend on the order of partitions
    y, values = rows.pop("y").to_numpy(), rows.to_numpy("float64")
    good, poor = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(good) or not len(poor):
        return None
    rng = np.random.default_rng(seed)
    scale = values.std(axis=0) + 1e-9
    difference = (values[rng.choice(good, PAIRS)] - values[rng.choice(poor, PAIRS)]) / scale
    sign = rng.choice([1.0, -1.0], PAIRS)
    weights = fit_logistic(difference * sign[:, None], (sign > 0).astype("float64"), penalty=10.0) / scale
    model = PreferenceModel(dict(zip(x, map(float, weights), strict=True)), 0.0)
    judged = docs.select("doc_id", model.strength(x).alias("s")).join(known, "doc_id")
    share = judged.agg(F.avg((F.col("y") == 0).cast("double"))).first()[0]
    model.cut = float(judged.agg(F.percentile_approx("s", share, 10_000)).first()[0])
    return model


def with_quality(df: DataFrame, model: PreferenceModel | None, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from THRESHOLD on) for each whole text; without a model every score is 0.5."""
    score = F.lit(0.5) if model is None else model.score(features(F.col(text)))
    return df.withColumn("score", score).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality").where(~held_out())
    model = train_preferences(docs, labels)
    return with_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
