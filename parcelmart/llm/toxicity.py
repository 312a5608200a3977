"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Toxic texts are ordinary for the most part, so the toxic dictionary learns only
from character strings that far more toxic than ordinary texts have.  Strings
also catch stems whose endings change, and a language with few toxic texts
counts as well, since ordinary texts of that language lack its strings too.  The
ordinary dictionary learns from words that a set of ordinary texts does not use.
A text's unfamiliar words and those with a telling string are cut into short
windows; a window that compresses better with the toxic dictionary speaks for
toxicity, as does the telling strings' share of the text.  How many windows must
do so by how many bytes, and how much that share counts, is calibrated on the
labelled texts.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import fit_logistic, held_out, labelled_sample, prepare_workers
from parcelmart.sources.tables import read_table

#: Labelled texts to learn from: at most so many of each class; of a longer text, a stretch of so many characters.
TEXTS_PER_CLASS, LONGEST = 1000, 20_000
#: Bytes of a string, and from which log-likelihood ratio (against equal shares in both classes) and ratio of shares it is telling.
STRING, EVIDENCE, RATIO = 6, 12.0, 3.0
#: Words per window, bytes per dictionary, and bytes of ordinary text that both dictionaries hold besides.
WINDOW_WORDS, DICTIONARY, COMMON = 5, 512, 16_000
#: Bytes gained in a window from which it counts, one count for each.
GAINS = (1, 2, 3, 4, 5)
#: Scores from here on are predicted toxic.
THRESHOLD = 0.3

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").lower().encode())


class CompressionModel:
    """Two dictionaries, the familiar words, and the calibration."""

    def __init__(self, familiar: frozenset[bytes], common: bytes, toxic: bytes, ordinary: bytes, telling: list[bytes]):
        self.familiar, self.contents = familiar, (toxic + common, ordinary + common)
        self.telling = telling
        self.weights = np.zeros(len(GAINS) + 3)
        self._compressors: list = []

    def __getstate__(self):
        return self.__dict__ | {"_compressors": []}

    def gains(self, own: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves against the ordinary one, per window of a text's unfamiliar words."""
        if not self._compressors:
            for content in self.contents:
                d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                p = zstandard.ZstdCompressionParameters.from_level(12, source_size=64, dict_size=len(content), min_match=5)
                d.precompute_compress(compression_params=p)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=d, compression_params=p).compress)
        toxic, ordinary = self._compressors
        windows = [b" " + b" ".join(own[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(own), WINDOW_WORDS)]
        return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], "int64")

    def features(self, text: str | None) -> np.ndarray:
        found = words(text)
        own = [w for w in found if w not in self.familiar]
        # No familiar word has a telling string.
        g, framed = self.gains(own), b" " + b"  ".join(own) + b" "
        share = np.log((sum(map(framed.count, self.telling)) + 0.5) / (len(found) + 50))
        return np.array([1.0, np.log1p(len(text or "")), share, *(np.log1p((g >= k).sum()) for k in GAINS)])

    def score(self, texts) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def strings(word: bytes) -> list[bytes]:
    """Overlapping strings of a word with a blank on both sides."""
    framed = b" " + word + b" "
    return [framed[i : i + STRING] for i in range(max(1, len(framed) - STRING + 1))]


def new_words(texts: list[str]) -> Iterator[set[bytes]]:
    """Different words of each text, without those that an earlier text has between the same neighbours.

    So copied texts and passages count once.
    """
    met: set[int] = set()
    for text in texts:
        found = words(text)
        places = {hash(place): place[1] for place in zip([b"", *found], found, [*found[1:], b""])}
        yield {w for place, w in places.items() if place not in met}
        met.update(places)


def telling_strings(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Strings that a far greater share of the toxic than of the ordinary texts has.

    Most strings of a telling word are telling by themselves; only the one with
    the most evidence is kept, as the others also occur in harmless words.
    """
    scale = len(toxic) / max(len(ordinary), 1)

    def evidence(chosen: Callable[[bytes], list[bytes]]) -> dict[bytes, float]:
        seen = Counter(s for ws in new_words(toxic) for s in {s for w in ws for s in chosen(w)})
        seen = {s: n for s, n in seen.items() if n > 1}
        usual = Counter(s for ws in new_words(ordinary) for s in {s for w in ws for s in chosen(w) if s in seen})
        expected = {s: (usual[s] + 0.5) * scale for s in seen}
        rated = {s: n * math.log(n / expected[s]) - n + expected[s] for s, n in seen.items() if n >= RATIO * expected[s]}
        return {s: value for s, value in rated.items() if value >= EVIDENCE}

    each = evidence(strings)
    return sorted(evidence(lambda w: sorted((s for s in strings(w) if s in each), key=lambda s: (-each[s], s))[:1]))


def dictionary(samples: list[list[bytes]]) -> bytes:
    """Dictionary content trained on the words of each sample that two samples at least have."""
    seen = Counter(w for ws in samples for w in set(ws))
    joined = [b" " + b" ".join(ws) + b" " for ws in ([w for w in s if seen[w] > 1] for s in samples) if ws]
    try:
        trained = zstandard.train_dictionary(DICTIONARY, joined).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the most common words as they are
        return b" ".join(w for w, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:40])[:DICTIONARY]
    # Behind its entropy tables, a dictionary has three repeat offsets (1, 4, 8) and then its content.
    return trained[trained.index(b"\x01\0\0\0\x04\0\0\0\x08\0\0\0") + 12 :]


def fit_compression_model(toxic: list[str], ordinary: list[str], shares: dict[int, int]) -> CompressionModel:
    """Train both dictionaries and calibrate to ``shares``, the rows of each class (0 and 1) among all labelled ones."""
    base, rest = ordinary[::2], ordinary[1::2]
    telling = telling_strings(toxic, ordinary)
    known = set(telling)
    told = {w for t in toxic + ordinary for w in set(words(t)) if not known.isdisjoint(strings(w))}
    usual = [w for t in base for w in words(t) if w not in told]
    familiar = frozenset(usual)
    unusual = [[w for w in words(t) if w not in familiar and w not in told] for t in rest]
    content = dictionary([[w for w in words(t) if w in told] for t in toxic])
    model = CompressionModel(familiar, b" ".join(usual)[:COMMON], content, dictionary(unusual), telling)
    x = np.array([model.features(t) for t in toxic + rest]).reshape(-1, len(model.weights))
    y = np.array([1.0] * len(toxic) + [0.0] * len(rest))
    weights = np.where(y == 1, shares[1] / max(len(toxic), 1), shares[0] / max(len(rest), 1)) * len(y) / sum(shares.values())
    model.weights = fit_logistic(x, y, weights, penalty=0.1)
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame | None = None, label: str = "toxic") -> CompressionModel | None:
    """Train on the documents that ``labels`` (default: ``docs`` itself) marks 0 or 1; None unless both occur.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label``.  Takes up to
    TEXTS_PER_CLASS texts of each class in the order of a hash of their content,
    and of a very long one a stretch whose place a hash decides.  Scores are
    calibrated to the classes' shares among all labelled rows.
    """
    known = (docs if labels is None else labels).where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
    shares = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    if len(shares) < 2:
        return None
    text = F.coalesce("text", F.lit(""))
    spare = F.greatest(F.char_length(text) - LONGEST, F.lit(0))
    stretch = text.substr((F.pmod(F.xxhash64(text), spare + 1) + 1).cast("int"), F.lit(LONGEST))
    rows = sorted((r.y, r.t) for r in labelled_sample(docs, known, "y", TEXTS_PER_CLASS).select("y", stretch.alias("t")).collect())
    # Mixed again, as each half of the ordinary texts has a purpose of its own.
    random.Random(7).shuffle(rows)
    toxic, ordinary = ([t for y, t in rows if y == label_] for label_ in (1, 0))
    return fit_compression_model(toxic, ordinary, shares)


def with_toxicity(spark: SparkSession, df: DataFrame, model: CompressionModel | None, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from THRESHOLD on) for each whole text.

    Null and empty texts score as texts without any toxic window; without a
    model every score is 0.  Existing columns of these names are replaced.
    """
    if model is None:
        return df.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts))

    out = df.withColumn("score", score(F.col(text)))
    return out.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out())
    model = train_toxicity_model(docs, labels)
    return with_toxicity(spark, docs.withColumn("held_out", held_out()), model).select("doc_id", "held_out", "score", "predicted")
