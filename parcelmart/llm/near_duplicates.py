"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has SLOTS minima of b bits each.  Two signatures that differ in at
most REACH slots must, in one of their CHUNKS parts, differ in one slot at most.
So each part is indexed once for every slot that may be wrong, with that slot
left out, and signatures within REACH always share a key.

Documents with a common key, directly or through others, form a candidate group.
Inside a group, links are confirmed on the full shingle sets.  A group is linked
by search: only documents that no confirmed link has reached yet are compared
again, so groups of many copies cost little more than one comparison each.
Groups too large for one task are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.common import broadcast_if_small, prepare_workers, release_memory, stored
from parcelmart.llm.graphs import connected_components, sorted_groups
from parcelmart.sources.tables import read_table

#: Slots per signature, their parts, and bits per slot.
SLOTS, CHUNKS, BITS = 24, 6, 16
#: Signatures that differ in so many slots or fewer always meet.
REACH = 2 * CHUNKS - 1
#: Bytes of text of one group that a task compares at once.
BLOCK_BYTES = 32_000_000
#: Documents of a large group that are compared with each of its blocks first.
GUIDES = 16
#: Rows up to which a side of a join is sent to all executors.
SMALL_SIDE = 1_000_000

_MIX = np.random.default_rng(11).integers(1, 2**63, (SLOTS + 64, 1), dtype="uint64") | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_HASHES = _WordHashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    Words are what ASCII blanks part, with A to Z in lower case.  A text of
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(_HASHES.__getitem__, words), "uint64", len(words))
    size = min(width, len(h))
    if not size:
        return h
    out = np.full(len(h) - size + 1, len(h) if len(h) < width else width, "uint64")
    for k in range(size):
        out = (out ^ h[k : len(h) - size + 1 + k]) * _MIX[SLOTS + k % 64]
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """BITS-bit minima of the shingle hashes under SLOTS mixing functions."""
    lows = np.full(SLOTS, np.iinfo("uint64").max, "uint64")
    for at in range(0, len(found), 4096):
        h = found[None, at : at + 4096] * _MIX[:SLOTS]
        h = (h ^ (h >> np.uint64(29))) * _MIX[:SLOTS]
        lows = np.minimum(lows, h.min(axis=1))
    return ((lows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype("int32")


def with_signatures(spark: SparkSession, docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """doc_id, n_shingles, set_hash (of the whole shingle set), slots, n_bytes; without the text."""
    prepare_workers(spark)

    @F.pandas_udf("n_shingles long, set_hash binary, slots array<int>, n_bytes long")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                found = shingles(t, width)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found), len(t or "")))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "slots", "n_bytes"])
        release_memory()

    return docs.select("doc_id", sign(F.col(text)).alias("s")).select("doc_id", "s.*")


def index_keys(slots: Column) -> Column:
    """Keys of a signature: each part with each of its slots left out."""
    size = SLOTS // CHUNKS
    parts = [[F.element_at(slots, c * size + s + 1) for s in range(size) if s != wrong] + [F.lit(c * size + wrong)] for c in range(CHUNKS) for wrong in range(size)]
    return F.array(*[F.xxhash64(*p) for p in parts])


def candidate_groups(spark: SparkSession, signed: DataFrame) -> DataFrame:
    """Groups of documents joined by common keys, directly or through others: doc_id, group.

    Each key links its documents to the smallest of them; no pairs are listed.
    """
    keyed = signed.select("doc_id", F.explode(index_keys(F.col("slots"))).alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = keyed.join(firsts, "key").where(F.col("doc_id") != F.col("first")).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(spark, edges).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one it is linked with, directly or through others.

    Two sets are linked if their intersection is ``percent`` hundredths of
    their union or more.  Every set that a search reaches is compared with all
    that no search has reached yet, so no link is missed.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    root, marked = np.full(len(sets), -1), np.zeros(len(values), bool)
    left = np.arange(len(sets))
    left_codes, left_starts = codes, ends - sizes
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            left_now = root[left] < 0
            if not left_now.all():
                left_codes = left_codes[np.repeat(left_now, sizes[left])]
                left = left[left_now]
                left_starts = np.cumsum(sizes[left]) - sizes[left]
            if not len(left):
                return root
            at = queue.pop()
            own = codes[ends[at] - sizes[at] : ends[at]]
            marked[own] = True
            both = np.add.reduceat(marked[left_codes].astype("int64"), left_starts)
            marked[own] = False
            reached = left[100 * both >= percent * (sizes[left] + sizes[at] - both)]
            root[reached] = first
            queue += reached.tolist()
    return root


def confirmed_links(spark: SparkSession, docs: DataFrame, members: DataFrame, width: int, percent: int, text: str) -> DataFrame:
    """Links inside each block of ``members`` (doc_id, group, block): group, doc_id and root, the first document it is linked with."""
    rows = docs.select("doc_id", F.col(text).alias("text")).join(members, "doc_id")
    order = ["group", "block"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in sorted_groups(batches, order):
            starts = np.flatnonzero(np.r_[True, (block[order].to_numpy()[1:] != block[order].to_numpy()[:-1]).any(axis=1)])
            roots = np.empty(len(block), "int64")
            ids = block["doc_id"].to_numpy()
            for a, b in zip(starts, [*starts[1:], len(block)], strict=True):
                roots[a:b] = ids[a:b][link_sets([shingles(t, width) for t in block["text"].iloc[a:b]], percent)]
            yield pd.DataFrame({"group": block["group"], "doc_id": ids, "root": roots})

    return rows.repartition(*order).sortWithinPartitions(*order, "doc_id").mapInPandas(link, "group long, doc_id long, root long")


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Classes of near-duplicate documents: doc_id, n_shingles, component_id (the class's smallest doc_id), kept.

    ``docs`` has a unique integer doc_id and ``text``; other columns are not
    read.  Documents are linked if ``percent`` hundredths of their joint
    shingles of ``width`` words are common.  Texts without words, null ones
    included, stay alone.
    """
    signed = stored(spark, with_signatures(spark, docs, width, text), "signatures")
    copies = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    distinct = stored(spark, signed.join(copies, (signed.doc_id == copies["first"]) & (signed.set_hash == copies.set_hash), "left_semi"), "distinct-sets")
    groups = stored(spark, candidate_groups(spark, distinct).join(distinct.select("doc_id", "n_bytes"), "doc_id"), "candidate-groups")

    # Groups beyond a block's size are dealt out by a hash of the id, with some guides in every block.
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    large = stored(spark, sizes.where("blocks > 1"), "large-groups")
    own = groups.join(F.broadcast(large) if large.count() <= SMALL_SIDE else large, "group", "left")
    block = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.lit(0)).cast("int")
    own = own.withColumn("block", block)
    members = own.select("doc_id", "group", "block")
    ranked = own.where("blocks > 1").withColumn("k", F.row_number().over(W.partitionBy("group").orderBy(F.xxhash64("doc_id"))))
    guides = ranked.where(F.col("k") <= GUIDES).select("doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    n_members = groups.count()
    dealt = broadcast_if_small(members.unionByName(guides).distinct(), n_members, SMALL_SIDE)
    links = stored(spark, confirmed_links(spark, docs, dealt, width, percent, text), "links")

    if not large.isEmpty():
        links = _finish_large_groups(spark, docs, own.where("blocks > 1"), links, width, percent, text)
    classes = links.groupBy("doc_id").agg(F.min("root").alias("root"))
    by_set = copies.join(classes.withColumnRenamed("doc_id", "first"), "first", "left").select("set_hash", F.coalesce("root", "first").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_hash")).alias("set_hash")).join(by_set, "set_hash", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _finish_large_groups(spark, docs, own, links, width, percent, text) -> DataFrame:
    """Join the blocks' links, then compare what is not in a group's largest class with all of its blocks.

    These strays are dealt out in rows of blocks as well, so that no task holds
    more than two blocks' texts; with them every link between different classes is found.
    """
    keys = own.select("group").distinct()
    small, linked = links.join(keys, "group", "left_anti"), links.join(keys, "group", "left_semi")
    classes = connected_components(spark, linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    placed = stored(spark, own.join(classes.withColumnRenamed("id", "doc_id"), "doc_id"), "large-classes")
    counts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("group").agg(F.max(F.struct("n", "component")).alias("top")).select("group", F.col("top.component").alias("main"))
    placed = placed.join(largest, "group")
    strays = placed.where("component != main")
    rows = strays.groupBy("group").agg(F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("rows"))
    cells = F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    residents = placed.join(rows, "group").select("doc_id", "group", "block", "blocks", cells.alias("row"))
    row = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rows")).cast("int")
    guests = strays.join(rows, "group").select("doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "blocks", row.alias("row"))
    cell = (F.col("row") * F.col("blocks") + F.col("block")).cast("int")
    dealt = residents.unionByName(guests).select("doc_id", "group", cell.alias("block")).distinct()
    more = confirmed_links(spark, docs, dealt, width, percent, text)
    edges = linked.unionByName(more).select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    final = connected_components(spark, edges)
    return small.unionByName(final.select(F.lit(None).cast("long").alias("group"), F.col("id").alias("doc_id"), F.col("component").alias("root")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of ``documents`` over shingles of four words."""
    return near_duplicates(spark, read_table(spark, root, "documents").select("doc_id", "text"), width=4)
