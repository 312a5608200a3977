"""Words that differ by a single letter, and the common form that a rare one stands for.

Each word is a vector that counts its letters.  One inserted, deleted or
replaced letter changes at most two counts by one, so near words have a squared
distance of one or two, which NumPy finds for a whole block of words at once as
a matrix product with the words of the same length and of one letter more.
Letter counts do not know the order of the letters; the pairs they leave are
compared letter by letter.

An edit leaves the first four or the last three letters of a word as they are.
Words therefore meet only in the block of their head and in that of their tail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import ascii_lower, stored
from parcelmart.session import ship_package

#: A word is a run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters of a word's head and tail; together they are the least length of a word.
HEAD, TAIL = 4, 3
#: Rarer words are left out, as are all misspellings that nobody repeats.
OCCURRENCES = 2
#: A form is at least so many times as frequent as the word it stands for.
FORM_RATIO = 10
#: Words from which a block is split into parts that meet pair by pair.
LARGEST_BLOCK = 20_000
#: Rows that a Python worker holds at once (more only for one block), rows of a matrix product, and letters compared at once.
HELD_ROWS, TILE, COMPARED = 30_000, 1024, 400_000


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in ``text``, A to Z in lower case (null: null)."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(LETTERS), F.lit(0))


def frequent_words(runs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n``, from one row per occurrence; short and single words go."""
    words = runs.where(F.char_length("word") >= HEAD + TAIL).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= OCCURRENCES)


class Words:
    """Words as one array of letters, and the place where each word starts."""

    def __init__(self, words: list[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.alphabet, letters = np.unique(codes, return_inverse=True)
        self.letters = letters.astype("uint8" if len(self.alphabet) < 256 else "uint32")
        self.lengths = np.fromiter(map(len, words), "int64", len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self, start: int, end: int) -> np.ndarray:
        """How often each letter stands in each of the words from ``start`` to ``end``."""
        row, own = np.repeat(np.arange(end - start), self.lengths[start:end]), self.letters[self.starts[start] : self.starts[end - 1] + self.lengths[end - 1]]
        size = (end - start) * len(self.alphabet)
        return np.bincount(row * len(self.alphabet) + own, minlength=size).reshape(end - start, -1).astype("float32")

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each word ``b`` is word ``a`` with one letter replaced or inserted; ``b`` is as long or one longer."""
        near, order = np.zeros(len(a), bool), np.argsort(self.lengths[a], kind="stable")
        lengths = self.lengths[a][order]
        cuts = np.flatnonzero(np.diff(lengths, prepend=-1))
        for start, end in zip(cuts, np.append(cuts[1:], len(order)), strict=False):
            n = int(lengths[start])
            stretch, step = sliding_window_view(self.letters, n), max(1, COMPARED // n)
            for at in range(start, end, step):
                own = order[at : min(at + step, end)]
                x, first = stretch[self.starts[a[own]]], self.starts[b[own]]
                from_left = stretch[first] == x
                agree = from_left.sum(axis=1)
                found = agree == n - 1
                longer = np.flatnonzero(self.lengths[b[own]] > n)
                from_right = stretch[first[longer] + 1] == x[longer]
                head = np.where(agree[longer] == n, n, from_left[longer].argmin(axis=1))
                tail = np.where(from_right.all(axis=1), n, from_right[:, ::-1].argmin(axis=1))
                found[longer] = head + tail >= n
                near[own] = found
        return near


def close_counts(counts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with a squared distance of one or two; rows are in order of length, which may differ by one."""
    squares = np.einsum("ij,ij->i", counts, counts)[:, None]
    ones = np.ones_like(squares)
    left, right = np.hstack([-2 * counts, squares, ones]), np.hstack([counts, ones, squares]).T.copy()
    for at in range(0, len(counts), TILE):
        end = min(at + TILE, len(counts))
        last = np.searchsorted(lengths, lengths[end - 1] + 1, "right")
        distance = (left[at:end] @ right[:, at:last]).ravel()
        close = np.flatnonzero(distance < 2.5)
        a, b = np.divmod(close[distance[close] > 0.5], last - at)
        keep = (a < b) & (lengths[b + at] - lengths[a + at] <= 1)
        yield a[keep] + at, b[keep] + at


def _whole_blocks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Join batches so that no block is cut; with the first row of each block."""
    held, size, enough = [], 0, HELD_ROWS
    for rows in batches:
        held.append(rows)
        size += len(rows)
        if size >= enough:
            joined = pd.concat(held, ignore_index=True)
            starts = _starts(joined, keys)
            if starts[-1]:
                yield joined.iloc[: starts[-1]], starts[:-1]
            held, size = [joined.iloc[starts[-1] :]], len(joined) - starts[-1]
            enough = max(HELD_ROWS, 2 * size)
    if size:
        joined = pd.concat(held, ignore_index=True)
        yield joined, _starts(joined, keys)


def _starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(rows), bool)
    new[0] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, once: ``a``, ``b`` and their occurrences ``n_a``, ``n_b``.

    ``words`` has different words of seven letters or more and their occurrences ``n``.
    """
    ship_package(spark)
    word, length = F.col("word"), F.char_length("word")
    ends = F.array(F.concat(F.lit("<"), F.substring(word, 1, HEAD)), F.concat(F.lit(">"), word.substr(length - (TAIL - 1), F.lit(TAIL))))
    placed = words.where(length >= HEAD + TAIL).select("word", "n", length.alias("length"), F.explode(ends).alias("block"))
    large = placed.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LARGEST_BLOCK)
    parts = F.coalesce(F.ceil(F.col("size") / LARGEST_BLOCK), F.lit(1))
    dealt = placed.join(large, "block", "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("word", "n", "length", "block", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_blocks(batches, ["block", "i", "j"]):
            text, part, n = rows.word.to_numpy(), rows.part.to_numpy(), rows.n.to_numpy()
            by_tail, crossing = rows.block.str.startswith(">").to_numpy(), (rows.i != rows.j).to_numpy()
            own = Words(list(text))
            for start, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
                if end - start < 2:
                    continue
                for a, b in close_counts(own.counts(start, end), own.lengths[start:end]):
                    a, b = a + start, b + start
                    if crossing[start]:
                        meet = part[a] != part[b]
                        a, b = a[meet], b[meet]
                    near = own.one_edit(a, b)
                    a, b = a[near], b[near]
                    if by_tail[start]:  # words with the same head have met there
                        heads = sliding_window_view(own.letters, HEAD)
                        new = (heads[own.starts[a]] != heads[own.starts[b]]).any(axis=1)
                        a, b = a[new], b[new]
                    if len(a):
                        yield pd.DataFrame({"a": text[a], "b": text[b], "n_a": n[a], "n_b": n[b]})

    blocks = dealt.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j", "length")
    return blocks.drop("length").mapInPandas(compare, "a string, b string, n_a long, n_b long")


def with_roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms that starts at each ``word``.

    A form is more frequent than its word by a fixed factor, so chains are short;
    each round doubles the stretch that a word has followed.
    """
    rooted = stored(spark, forms.withColumn("root", F.col("form")), "word-forms")
    while True:
        onward = rooted.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        moved = rooted.join(onward, F.col("root") == F.col("_word"), "left")
        rooted = stored(spark, moved.select(*forms.columns, F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        if rooted.where("_moved").isEmpty():
            return rooted.drop("_moved")
        rooted = rooted.drop("_moved")


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """For each word: its near words and the form it stands for.

    ``words`` has different words and their occurrences ``n``; null words and
    those under seven letters are left out, further columns are dropped.  Returns
    word, form (the most frequent near word, ties in code point order, if it is
    ten times as frequent; else null), root (the last form reached from form to
    form; the word itself without any), n, n_near and form_n.
    """
    words = stored(spark, words.where(F.char_length("word") >= HEAD + TAIL).select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = near_words(spark, words)
    sides = F.array(F.struct(F.col("a").alias("word"), (-F.col("n_b")).alias("rank"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), (-F.col("n_a")).alias("rank"), F.col("a").alias("near")))
    best = pairs.select(F.inline(sides)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    fits = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n")
    )
    known = stored(spark, known, "near-words")
    roots = with_roots(spark, known.where(F.col("form").isNotNull()).select("word", "form")).select("word", "root")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per occurrence of a word in ``docs``: the columns besides ``text``, and ``word``."""
    return docs.select(*[c for c in docs.columns if c != text], F.explode(letter_runs(F.col(text))).alias("word"))
