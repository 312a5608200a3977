"""Long passages that occur more than once in a corpus, and their removal.

A passage counts as repeated where a string of LENGTH bytes also starts anywhere
else.  The search sorts suffixes of many documents at once and compares
neighbours, in two steps that keep every part small:

1.  Each start of a LENGTH-byte string belongs to an anchor: the short string in
    it with the smallest hash.  Equal strings have equal anchors at the same
    offset.  Neighbouring starts with the same anchor form a segment, and only
    segments whose anchor occurs again go on, equal ones once with their number.
2.  Segments with a common anchor are aligned at it.  Their Burrows-Wheeler
    order is then built column by column from the right: each round puts one more
    symbol in front of every segment, sorts by it without disturbing the order so
    far, and updates the common prefixes of neighbours.  A start is repeated if
    its common prefix with a neighbour reaches LENGTH.

Anchors with very many different segments are taken up again with longer
anchors, up to whole strings, so no task holds more than a bounded number.

Passages can also be told by their number of words, whatever their bytes.  Every
word is then one hash, anchors are short strings of words, and the windows of
words around anchors that occur again are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import broadcast_if_small, prepare_workers, release_memory, stored
from parcelmart.llm.graphs import sorted_groups
from parcelmart.sources.tables import read_table

#: Bytes from which a repeated string is removed.
LENGTH = 400
#: Words from which a repeated passage of running text is removed, even if it has fewer bytes.
WORDS = 50
#: Different segments of one anchor that a task takes at once.
SEGMENTS = 20_000
#: Starts that a worker hashes at once.
STRETCH = 1 << 17
#: Spans up to which they are sent to all executors instead of shuffling the texts.
SMALL_SIDE = 2_000_000

_rng = np.random.default_rng(5)
_VALUES = _rng.integers(1, 2**63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        p = np.full(max(n, 1 << 16), base, "uint64")
        p[0] = 1
        _POWERS[base] = np.multiply.accumulate(p)
    return _POWERS[base][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _running(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which :func:`_hashed` tells the hash of any string in ``values``."""
    sums = np.zeros(len(values) + 1, "uint64")
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 2**64), len(values))


def _hashed(running: tuple[np.ndarray, np.ndarray], at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    sums, back = running
    return _mixed((sums[at + size] - sums[at]) * back[at])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, a run of bytes without white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, space, True]))
    begin, end = edges[::2], edges[1::2]
    hashes = np.zeros(len(begin), "uint64")
    for i, j in pairwise([0, *np.searchsorted(begin, np.arange(STRETCH, len(data), STRETCH)), len(begin)]):
        if i < j:
            hashes[i:j] = _hashed(_running(_VALUES[data[begin[i] : end[j - 1]]]), begin[i:j] - begin[i], end[i:j] - begin[i:j])
    return hashes, begin, end


def segments(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor of ``anchor`` symbols: bytes, or hashes of words.

    Returns for each run its first start, number of starts, offset of the
    anchor from the first start, hash of the anchor, and hash of the whole run.
    """
    starts = len(data) - length + 1
    if starts <= 0:
        return tuple(np.zeros(0, t) for t in ("int64", "int64", "int64", "uint64", "uint64"))
    n, width = len(data), length - anchor + 1
    sums, back = running = _running(_VALUES[data] if data.dtype == "uint8" else data)
    short = _mixed((sums[anchor:] - sums[: n - anchor + 1]) * back[: n - anchor + 1])
    # Smallest hash of each sliding window, its place packed into the low bits: prefix and suffix minima of fixed blocks.
    low = np.uint64((1 << 20) - 1)
    packed = np.full(-(-len(short) // width) * width, np.iinfo("uint64").max, "uint64")
    packed[: len(short)] = (short & ~low) | np.arange(len(short), dtype="uint64")
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & low).astype("int64")
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    count = np.diff(np.r_[first, starts])
    offset = place[first] - first
    whole = _mixed(_hashed(running, first, count + length - 1) + (offset * 100_003 + count).astype("uint64"))
    return first, count, offset, short[place[first]], whole


def repeated_starts(left: list[bytes], right: list[bytes], group: np.ndarray, count: np.ndarray, copies: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of repeated strings among segments that are aligned at their group's anchor.

    ``left`` and ``right`` are the bytes before and behind each segment's
    anchor, ``count`` its string starts and ``copies`` its number of
    occurrences.  Returns pairs (segment, start from the segment's beginning).
    """
    m, reach = len(left), length - anchor
    columns = np.full((2 * reach, m), 256, "uint16")
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        columns[reach - len(a) : reach, i] = np.frombuffer(a, "uint8")
        columns[reach : reach + len(b), i] = np.frombuffer(b, "uint8")
    before = np.array([len(a) for a in left])
    order, common = np.arange(m), np.zeros(m, "int16")
    found = []

    def insert(symbols: np.ndarray, grown: int, ends: int | None) -> None:
        """Put one symbol in front of every segment: its new order, and each one's common prefix with its predecessor."""
        nonlocal order, common
        own = symbols[order]
        by = np.argsort(own, kind="stable")
        sorted_symbols = own[by]
        same = np.r_[False, (sorted_symbols[1:] == sorted_symbols[:-1])]
        if ends is not None:
            same &= sorted_symbols != ends
        fresh = np.zeros(m, "int16")
        at = np.flatnonzero(same)
        if len(at):
            # Least common prefix between the two old places, from minima over stretches of doubling length.
            lo, hi = by[at - 1] + 1, by[at]
            level = np.frexp(hi - lo + 1)[1] - 1
            least, table = np.empty(len(at), "int16"), common
            for k in range(level.max() + 1):
                use = level == k
                least[use] = np.minimum(table[lo[use]], table[hi[use] - (1 << k) + 1])
                table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table
            fresh[at] = least + grown
        order, common = order[by], fresh

    def note(column: int) -> None:
        """Record the strings that start ``column`` bytes before the anchor and are repeated."""
        long = common >= length
        hit = long | np.r_[long[1:], False]
        start = before[order] - column
        keep = (start >= 0) & (start < count[order]) & (hit | (copies[order] > 1))
        found.append((order[keep], start[keep]))

    for c in range(2 * reach - 1, reach - 1, -1):
        insert(columns[c], 1, 256)
    insert(group, anchor, None)
    note(0)
    for c in range(reach - 1, -1, -1):
        insert(columns[c], 1, 256)
        note(reach - c)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of the same row as (row, first, last)."""
    by = np.lexsort((starts, rows))
    rows, starts = rows[by], starts[by]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(rows) else np.zeros(0, "int64")
    ends = np.r_[new[1:], len(rows)] - 1 if len(new) else new
    return rows[new], starts[new], starts[ends]


def _tables(names: list[str], parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """Put the columns of many small parts together to tables of some size."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > 20_000:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))
    release_memory()


_SEGMENT = "doc_id long, first int, n int, off int, anchor long, segment long"


def _segments_of(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Segments of all string starts, or of those in ``ranges`` (array of first, n) where the column exists."""
    limited = "ranges" in docs.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in batches:
            for i, (doc_id, text) in enumerate(zip(rows["doc_id"], rows["text"], strict=True)):
                data = np.frombuffer((text or "").encode(), "uint8")
                ranges = [(r["first"], r["n"]) for r in rows["ranges"].iloc[i]] if limited else [(0, len(data) - length + 1)]
                for begin, n in ranges:
                    for at in range(begin, begin + n, STRETCH):
                        part = data[at : min(at + STRETCH, begin + n) + length - 1]
                        first, count, off, key, whole = segments(part, length, anchor)
                        yield np.full(len(first), doc_id), first + at, count, off, key.view("int64"), whole.view("int64")

    names = ["doc_id", "first", "n", "off", "anchor", "segment"]
    return docs.mapInPandas(lambda batches: _tables(names, cut(batches)), _SEGMENT)


def _judged(docs: DataFrame, chosen: DataFrame, most: int, length: int, anchor: int) -> DataFrame:
    """Repeated starts of the ``chosen`` segments, ``most`` at most: segment, a, b (first and last, from the segment's beginning)."""
    wanted = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "off", "anchor", "segment", "copies")).alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, parts in zip(rows["text"], rows["parts"], strict=True):
                data = text.encode()
                for p in parts:
                    at = p["first"] + p["off"]
                    out.append((p["anchor"], p["segment"], p["n"], p["copies"], data[p["first"] : at], data[at + anchor : p["first"] + p["n"] + length - 1]))
            yield pd.DataFrame(out, columns=["anchor", "segment", "n", "copies", "before", "behind"])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sorted_groups(batches, ["anchor"], SEGMENTS // 2):
            ends = np.flatnonzero(np.r_[rows["anchor"].to_numpy()[1:] != rows["anchor"].to_numpy()[:-1], True]) + 1
            begin = 0
            while begin < len(rows):
                fit = ends[(ends > begin) & (ends <= begin + SEGMENTS)]
                stop = int(fit[-1] if len(fit) else ends[ends > begin][0])
                part = rows.iloc[begin:stop]
                row, start = repeated_starts(list(part["before"]), list(part["behind"]), part["anchor"].to_numpy(), part["n"].to_numpy(), part["copies"].to_numpy(), length, anchor)
                row, a, b = _runs(row, start)
                yield pd.DataFrame({"segment": part["segment"].to_numpy()[row], "a": a, "b": b})
                begin = stop
        release_memory()

    # A segment takes about twice the memory of a span.
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted, most, SMALL_SIDE // 2), "doc_id")
    cuts = texts.mapInPandas(cut, "anchor long, segment long, n int, copies long, before binary, behind binary")
    return cuts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(judge, "segment long, a int, b int")


def _again(spark: SparkSession, df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once."""
    keys = stored(spark, df.groupBy(key).agg(F.count(F.lit(1)).alias("total")).where("total > 1").select(key), f"repeated-{key}s")
    return df.join(broadcast_if_small(keys, keys.count(), SMALL_SIDE), key, "left_semi")


def _join_windows(first: pd.Series, end: pd.Series) -> pd.Series:
    """Join sorted windows that touch or overlap."""
    out = []
    for a, b in zip(first, end, strict=True):
        new = np.r_[True, a[1:] > b[:-1]]
        out.append([{"a": x, "b": y} for x, y in zip(a[new], b[np.r_[new[1:], True]], strict=True)])
    return pd.Series(out)


def _repeated_windows(spark: SparkSession, docs: DataFrame, words: int) -> DataFrame:
    """Strings of ``words`` words that occur more than once: doc_id, a, b (first byte and end)."""
    anchor = max(1, words // 2)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                hashes = words_of(np.frombuffer((text or "").encode(), "uint8"))[0]
                for at in range(0, len(hashes) - words + 1, STRETCH):
                    first, count, _, key, _ = segments(hashes[at : at + STRETCH + words - 1], words, anchor)
                    yield np.full(len(first), doc_id), first + at, count, key.view("int64")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in batches:
            for doc_id, text, ranges in zip(rows["doc_id"], rows["text"], rows["ranges"], strict=True):
                hashes, begin, end = words_of(np.frombuffer(text.encode(), "uint8"))
                running = _running(hashes)
                for r in ranges:
                    at = np.arange(r["first"], r["first"] + r["n"])
                    yield np.full(len(at), doc_id), _hashed(running, at, words).view("int64"), begin[at], end[at + words - 1]

    near = _again(spark, docs.mapInPandas(lambda batches: _tables(["doc_id", "first", "n", "anchor"], cut(batches)), "doc_id long, first int, n int, anchor long"), "anchor")
    ranges = stored(spark, near.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("ranges")), "word-ranges")
    n = ranges.agg(F.sum(F.size("ranges"))).first()[0] or 0
    texts = docs.join(broadcast_if_small(ranges, n, SMALL_SIDE), "doc_id")
    strings = texts.mapInPandas(lambda batches: _tables(["doc_id", "window", "a", "b"], windows(batches)), "doc_id long, window long, a int, b int")
    # Both uses of the strings belong to one query, so the texts behind them are shuffled once.
    windows_again = strings.groupBy("window").agg(F.count(F.lit(1)).alias("total")).where("total > 1").select("window")
    strings = strings.join(windows_again, "window", "left_semi")
    # Both ends of a document's windows rise together, so each sorted list keeps them paired.
    ends = strings.groupBy("doc_id").agg(*(F.sort_array(F.collect_list(c)).alias(c) for c in "ab"))
    join = F.pandas_udf(_join_windows, "array<struct<a: int, b: int>>")
    return ends.select("doc_id", F.explode(join("a", "b")).alias("s")).select("doc_id", "s.a", "s.b")


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH, text: str = "text", words: int | None = None) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that occur more than once: doc_id, spans.

    With ``words``, strings of that many whole words count as well, however short.
    ``docs`` has a unique integer doc_id and ``text``.  Spans are maximal runs
    (a, b) of UTF-8 bytes, b excluded, in order; documents without any are left out.
    """
    prepare_workers(spark)
    docs = docs.select("doc_id", F.col(text).alias("text"))
    found, source = [], docs
    for anchor in (length // 4, length * 3 // 4, length):
        # Most anchors occur once; dropping their segments first keeps them out of every later shuffle.
        cut = stored(spark, _again(spark, stored(spark, _segments_of(source, length, anchor), "segments"), "anchor"), "repeated-segments")
        distinct = cut.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "first", "n", "off")).alias("home"))
        chosen = distinct = stored(spark, distinct.select("anchor", "segment", "copies", "home.*"), "distinct-segments")
        hot = stored(spark, distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > SEGMENTS), "hot-anchors")
        n_hot = hot.count()
        if n_hot:
            hot = broadcast_if_small(hot.select("anchor"), n_hot, SMALL_SIDE)
            chosen = distinct.join(hot, "anchor", "left_anti")
        repeated = _judged(docs, chosen, distinct.count(), length, anchor)
        found.append(cut.join(repeated, "segment").select("doc_id", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b") + length).alias("b")))
        if not n_hot:
            break
        ranges = cut.join(hot, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
        source = docs.join(ranges, "doc_id")
    if words:
        found.append(_repeated_windows(spark, docs, words))
    covered = found[0]
    for more in found[1:]:
        covered = covered.unionByName(more)
    merge = F.pandas_udf(_merge_spans, "array<struct<a: int, b: int>>")
    return stored(spark, covered.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("spans")).withColumn("spans", merge("spans")), "spans")


def _merge_spans(rows: pd.Series) -> pd.Series:
    """Join sorted spans that touch or overlap."""
    out = []
    for spans in rows:
        done: list[dict] = []
        for s in spans:
            if done and s["a"] <= done[-1]["b"]:
                done[-1]["b"] = max(done[-1]["b"], s["b"])
            else:
                done.append({"a": s["a"], "b": s["b"]})
        out.append(done)
    return pd.Series(out)


def without_spans(docs: DataFrame, spans: DataFrame, text: str = "text", as_text: bool = False) -> DataFrame:
    """Add ``_cut`` to every document: kept (the remaining bytes), n_bytes, n_removed, n_spans (null text: empty).

    With ``as_text``, kept is a string, and characters that a cut splits go as a whole.
    """
    n = spans.agg(F.sum(F.size("spans"))).first()[0] or 0

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for t, s in zip(texts, found, strict=True):
                data, at, parts = (t or "").encode(), 0, []
                own = [] if s is None else s
                for x in own:
                    parts.append(data[at : x["a"]])
                    at = x["b"]
                parts.append(data[at:])
                left = sum(map(len, parts))
                kept = "".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts)
                rows.append((kept, len(data), len(data) - left, len(own)))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    own = docs.join(broadcast_if_small(spans.withColumnRenamed("spans", "_spans"), n, SMALL_SIDE), "doc_id", "left")
    return own.withColumn("_cut", cut(F.col(text), F.col("_spans"))).drop("_spans")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = without_spans(docs, repeated_spans(spark, docs))
    return cut.select("doc_id", "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans", F.sha2("_cut.kept", 256).alias("kept_sha256"))
