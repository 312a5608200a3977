"""Corpus operators as steps that take documents and return documents.

Documents have doc_id, text, lang, source and n_chars; further columns are
dropped.  Rows are told apart by a hash of their id and text, so ids may be null
or repeated.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.bpe import with_checked_tokens
from parcelmart.llm.common import broadcast_if_small, held_out, stored
from parcelmart.llm.decontamination import contamination
from parcelmart.llm.language import UNDETERMINED, train_language_model, with_language
from parcelmart.llm.near_duplicates import near_duplicates
from parcelmart.llm.repeats import WORDS, repeated_spans, without_spans

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Rows up to which decisions are sent to all executors instead of shuffling the texts.
SMALL_SIDE = 1_000_000
#: Probability from which the language network overrules a document's own label.
SURE = 0.95


def keyed(docs: DataFrame) -> DataFrame:
    """The documents' own columns and ``_key``, equal for rows with equal id and text."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("_key"))


def as_documents(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("_key").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Drop texts whose language cannot be told (no text or no letter in it) and correct ``lang``.

    Where the network is at least SURE of a text's language, ``lang`` becomes
    that; elsewhere only missing values are filled in.
    """
    own = docs.select(*COLUMNS)
    found = with_language(spark, own, train_language_model(own.where(~F.coalesce(held_out(), F.lit(False)))))
    known = found.where(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.when(F.col("score") >= SURE, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest id.

    Of rows that are equal in id and text one stays.  Texts without words stay.
    """
    own = keyed(docs)
    ids = own.select("_key", "doc_id", "text").groupBy("_key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    classes = near_duplicates(spark, as_documents(own)).select(F.col("doc_id").alias("_key"), F.col("component_id").alias("class")).distinct()
    placed = stored(spark, classes.join(ids, "_key"), "near-duplicate-classes")
    chosen = placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "_key", "n")).alias("c")).select("c._key", "c.n")
    chosen = stored(spark, chosen, "kept-documents")
    kept = own.join(broadcast_if_small(chosen, chosen.count(), SMALL_SIDE), "_key")
    repeated = kept.where("n > 1").dropDuplicates(["_key"])
    return kept.where("n = 1").unionByName(repeated).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove passages of at least 400 bytes or WORDS words that occur more than once.

    A character that a cut would split goes as a whole.
    """
    own = keyed(docs)
    spans = repeated_spans(spark, as_documents(own), words=WORDS)
    cut = without_spans(own.withColumnRenamed("doc_id", "_id").withColumnRenamed("_key", "doc_id"), spans, as_text=True)
    text = F.when(F.col("_cut.n_removed") > 0, F.col("_cut.kept")).otherwise(F.col("text"))
    out = cut.drop("doc_id").withColumn("text", text).withColumnRenamed("_id", "doc_id")
    return out.withColumn("n_chars", F.when(F.col("_cut.n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents of which a twentieth or more stems from ``benchmark`` items."""
    own = keyed(docs)
    found = contamination(spark, as_documents(own), benchmark).where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    found = stored(spark, found, "contaminated-documents")
    return own.join(broadcast_if_small(found, found.count(), SMALL_SIDE), "_key", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, ids, n_tokens, and exact, whether they decode to the text."""
    out = with_checked_tokens(spark, docs.select("doc_id", "lang", "source", "text"), rank_file)
    return out.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "exact")
