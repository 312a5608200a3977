"""Language identification with a small byte convolutional network.

Texts are cut into windows of fixed length.  Filters of several widths slide
over a window's bytes, each filter keeps its highest response, and a softmax
layer turns these into language probabilities.  A text's prediction combines
all its windows.  The network is trained in numpy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.common import held_out, prepare_workers, release_memory
from parcelmart.sources.tables import read_table

#: Byte positions per window at which filters start.
WINDOW = 256
#: Filter widths in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16
#: Labelled texts to learn from: at most so many per language and in total.
TEXTS_PER_LANGUAGE, TEXTS = 500, 10_000
#: Windows taken from each of them, spread evenly over the whole text.
WINDOWS_PER_TEXT = 4
#: What texts without any letter are called.
UNDETERMINED = "und"


class ByteNetwork:
    """Weights of the network; byte 0 is padding and never responds."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype("float32") for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype("float32")
        self.bias = np.zeros(len(labels), "float32")

    def _responses(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """For each width: responses at every start of ``data`` (bytes, padded by the widest filter)."""
        n = len(data) - max(WIDTHS) + 1
        for table in self.filters:
            r = table[0].take(data[:n], axis=0)
            for j in range(1, len(table)):
                r += table[j].take(data[j : j + n], axis=0)
            yield r

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Highest response of each filter per window; ``data`` holds whole windows and the final padding."""
        return np.hstack([r.reshape(-1, WINDOW, FILTERS).max(axis=1) for r in self._responses(data)])

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def train(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on cross-entropy; gradients reach a filter only where it responded most."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out, self.bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        pad = max(WIDTHS) - 1
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 64):
                x, y = windows[order[at : at + 64]], targets[order[at : at + 64]]
                flat = np.concatenate([x.ravel(), np.zeros(pad, "uint8")])
                best, values = [], []
                for r in self._responses(flat):
                    r = r.reshape(len(x), WINDOW, FILTERS)
                    best.append(r.argmax(axis=1))
                    values.append(np.take_along_axis(r, best[-1][:, None], axis=1)[:, 0])
                pooled = np.hstack(values)
                d = np.exp(self.log_probabilities(pooled))
                d[np.arange(len(y)), y] -= 1
                d /= len(y)
                back = (d @ self.out.T) * (pooled > 0)
                grads = []
                for k, w in enumerate(WIDTHS):
                    g = np.zeros_like(self.filters[k])
                    starts = best[k] + np.arange(len(x))[:, None] * WINDOW
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(w):
                        np.add.at(g, (j, flat[starts + j], np.arange(FILTERS)[None, :]), part)
                    grads.append(g)
                grads += [np.maximum(pooled, 0).T @ d, d.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely label and its probability for each whole text, from the mean over its windows."""
        labels, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = np.frombuffer((text or "").encode(), "uint8")
            total, n = np.zeros(len(self.labels)), 0
            for at in range(0, max(len(data), 1), WINDOW * 256):
                part = data[at : at + WINDOW * 256 + max(WIDTHS) - 1]
                windows = -(-min(max(len(part), 1), WINDOW * 256) // WINDOW)
                padded = np.zeros(windows * WINDOW + max(WIDTHS) - 1, "uint8")
                padded[: min(len(part), len(padded))] = part[: len(padded)]
                total += self.log_probabilities(self.pooled(padded)).sum(axis=0)
                n += windows
            p = np.exp(total / n - (total / n).max())
            labels.append(self.labels[int(p.argmax())])
            scores[i] = p.max() / p.sum()
        return labels, scores


def labelled_windows(df: DataFrame, text: str, label: str) -> list:
    """Windows of a bounded number of labelled texts: (label, bytes) rows.

    Texts are taken in the order of a hash of their content, up to
    TEXTS_PER_LANGUAGE of each language and TEXTS in total.  Some windows are
    cut short, so that the network also learns from little text.
    """
    order = F.xxhash64(text)
    known = df.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(label).alias("label"), F.col(text).alias("text"))
    own = known.withColumn("rank", F.row_number().over(W.partitionBy("label").orderBy(order, "text")))
    chosen = own.where(F.col("rank") <= TEXTS_PER_LANGUAGE).orderBy("rank", "label").limit(TEXTS)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for label_, text_ in zip(rows.label, rows.text, strict=True):
                data = text_.encode()
                for k in range(min(WINDOWS_PER_TEXT, len(data) // WINDOW + 1)):
                    at = k * max(len(data) - WINDOW, 0) // WINDOWS_PER_TEXT
                    out.append((label_, data[at : at + (WINDOW if k % 2 == 0 else WINDOW // 6)]))
            yield pd.DataFrame(out, columns=["label", "data"])

    return chosen.select("label", "text").mapInPandas(cut, "label string, data binary").collect()


def train_language_model(df: DataFrame, text: str = "text", label: str = "lang") -> ByteNetwork | None:
    """Train on the labelled rows of ``df``; None when there are none."""
    rows = sorted((r.label, bytes(r.data)) for r in labelled_windows(df, text, label))
    if not rows:
        return None
    model = ByteNetwork(sorted({r[0] for r in rows}))
    windows = np.zeros((len(rows), WINDOW), "uint8")
    for i, (_, data) in enumerate(rows):
        windows[i, : len(data)] = np.frombuffer(data, "uint8")
    model.train(windows, np.array([model.labels.index(r[0]) for r in rows]))
    return model


def with_language(spark: SparkSession, df: DataFrame, model: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when there was nothing to learn from.  Existing columns of these
    names are replaced.
    """
    if model is None:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, p double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, scores = shared.value.predict(list(texts))
            yield pd.DataFrame({"lang": labels, "p": scores})
        release_memory()

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = df.withColumns({"_letters": has_letter, "_found": predict(F.col(text))})
    return out.withColumns(
        {
            "lang_pred": F.when(F.col("_letters"), F.col("_found.lang")).otherwise(UNDETERMINED),
            "score": F.when(F.col("_letters"), F.col("_found.p")).otherwise(0.0),
        }
    ).drop("_letters", "_found")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_language(spark, rows, model).select("doc_id", "held_out", "lang_pred", "score")
