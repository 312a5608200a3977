"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that its predecessor left and returns those it
keeps.  Every result is written as Parquet and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelmart.llm import stages
from parcelmart.llm.bpe import read_ranks
from parcelmart.llm.common import stored
from parcelmart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.keep_known_languages(spark, docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.drop_near_duplicates(spark, docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.cut_repeated_passages(spark, docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.drop_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.encode(spark, docs, read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", identify_language),
    ("near duplicates", deduplicate),
    ("repeated passages", remove_repeats),
    ("benchmark passages", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
