"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds postings (document, position) of single words.  A search starts
from the two rarest words of every window of a benchmark item.  Their postings,
shifted by the words' places in the item, meet where document and item line up;
only there are the remaining words compared.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelmart.llm.common import ascii_lower, broadcast_if_small, stored
from parcelmart.sources.tables import read_table

#: Everything in ASCII but digits and small letters parts words; other scripts' characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Consecutive words of an item that make a match.
WINDOW = 13
#: A side of a join is sent to all executors up to this many rows, and shuffled beyond.
SMALL_SIDE = 500_000


def words_of(text: Column) -> Column:
    """Words of a text with A to Z in lower case (null: none)."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def postings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The positional index in rows: doc_id, pos (from 0), term."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(words_of(F.col(text))).alias("pos", "term"))


def item_terms(items: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Words of the benchmark items: item_id, n_item (words in the item), at, term."""
    words = items.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    return words.select("item_id", F.size("words").alias("n_item"), F.posexplode("words").alias("at", "term"))


def _own_keys(spark: SparkSession, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each different text once, as item_id (a key of its own) and text; and the given ids (also null) of each key.

    Repeated rows, several texts under one id and missing ids thus stay apart.
    """
    given = items.select(F.col("item_id").alias("given_id"), "text").where(F.col("text").isNotNull()).distinct()
    texts = stored(spark, given.select("text").distinct().select(F.monotonically_increasing_id().alias("item_id"), "text"), "item-texts")
    return texts, given.join(texts, "text").select("item_id", "given_id")


def _rarest(terms: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window, as item_id, n_item, at, term.

    A window with a word that no document has cannot occur and is left out.
    """
    known = terms.join(counts, "term", "left").fillna(0, ["n"])
    size = F.least(F.col("n_item"), F.lit(window))
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - size + 1), F.least(F.col("at"), F.col("n_item") - size))
    by_window = known.withColumn("start", F.explode(starts))
    ranked = by_window.withColumns(
        {
            "rank": F.row_number().over(W.partitionBy("item_id", "start").orderBy("n", "at")),
            "least": F.min("n").over(W.partitionBy("item_id", "start")),
        }
    )
    return ranked.where((F.col("rank") <= 2) & (F.col("least") > 0)).select("item_id", "n_item", "at", "term").distinct()


def phrase_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Where windows of the items occur word for word: doc_id, item_id, positions (array of word positions).

    ``docs`` has doc_id and ``text``, ``items`` has item_id and text.  A window
    is ``window`` consecutive words of an item, or all words of a shorter one.
    Items with equal texts match alike; null and empty texts match nothing.  An
    id with several texts has a row for each of them that occurs.
    """
    items, ids = _own_keys(spark, items)
    terms = stored(spark, item_terms(items), "item-terms")
    n_terms = terms.count()
    index = postings(docs, text)
    wanted = broadcast_if_small(terms.select("term").distinct(), n_terms, SMALL_SIDE)
    counts = index.join(wanted, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    anchors = stored(spark, _rarest(terms, counts, window), "item-anchors")
    found = index.join(broadcast_if_small(anchors, anchors.count(), SMALL_SIDE), "term")
    # Postings of one document and item that agree in this shift lie on one alignment.
    aligned = found.groupBy("doc_id", "item_id", (F.col("pos") - F.col("at")).alias("shift")).agg(
        F.count(F.lit(1)).alias("n"), F.first("n_item").alias("n_item")
    )
    aligned = aligned.where(F.col("n") >= F.least(F.col("n_item"), F.lit(2))).select("doc_id", "item_id", "shift")
    aligned = stored(spark, aligned, "item-alignments")

    owners = aligned.select("doc_id").distinct()
    owned = docs.join(broadcast_if_small(owners, owners.count(), SMALL_SIDE), "doc_id", "left_semi")
    owned = owned.select("doc_id", words_of(F.col(text)).alias("words"))
    wordings = items.select("item_id", words_of(F.col("text")).alias("item"))
    shifts = aligned.groupBy("doc_id", "item_id").agg(F.collect_list("shift").alias("shifts"))
    size = F.least(F.size("item"), F.lit(window))

    def occurring(words: Column, item: Column, shift: Column) -> Column:
        first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(words) - shift) - size
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(starts, lambda k: F.slice(words, shift + k + 1, size) == F.slice(item, k + 1, size))
        return F.flatten(F.transform(same, lambda k: F.sequence(shift + k, shift + k + size - 1)))

    positions = F.array_distinct(F.flatten(F.transform("shifts", lambda s: occurring(F.col("words"), F.col("item"), s))))
    matches = shifts.join(wordings, "item_id").join(owned, "doc_id").select("doc_id", "item_id", positions.alias("positions"))
    return matches.where(F.size("positions") > 0).join(ids, "item_id").select("doc_id", F.col("given_id").alias("item_id"), "positions")


def proximity_matches(docs: DataFrame, items: DataFrame, within: int, text: str = "text") -> DataFrame:
    """Where all different words of an item stand within ``within`` consecutive words, in any order.

    Returns doc_id, item_id and pos, the first word of each such stretch.
    """
    items, ids = _own_keys(items.sparkSession, items)
    terms = item_terms(items).select("item_id", "term").distinct()
    sizes = terms.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_terms"))
    ahead = W.partitionBy("doc_id", "item_id").orderBy("pos").rangeBetween(0, within - 1)
    near = postings(docs, text).join(terms, "term").withColumn("seen", F.size(F.collect_set("term").over(ahead)))
    found = near.join(sizes, "item_id").where(F.col("seen") == F.col("n_terms"))
    return found.join(ids, "item_id").select("doc_id", F.col("given_id").alias("item_id"), "pos")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """How much of each document stems from the items.

    Returns doc_id, n_words, n_hit (words inside any occurring window),
    n_items (items with occurring windows), items_sha256 (their ids, sorted as
    strings and comma-joined) and contaminated: at least a twentieth of the
    words are hit.  Documents without words are never contaminated.  Items
    without an id count in n_hit only.
    """
    matches = phrase_matches(spark, docs.select("doc_id", text), items.select("item_id", "text"), window, text)
    hits = matches.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    sizes = docs.select("doc_id", F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    out = sizes.join(hits, "doc_id", "left")
    n_hit, found = F.coalesce(F.col("n_hit"), F.lit(0)), F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return out.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of benchmark passages in every document."""
    return contamination(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
