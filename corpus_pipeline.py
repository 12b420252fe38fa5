"""From raw documents to a training mix: identify, deduplicate, decontaminate, mix.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last adds the shard and place of every copy in the mix.
Stages handle missing values, repeated rows and empty tables as the operators
they call do; a document without an id is judged like others where its text
decides, but no decision about an id reaches it, so it stays until the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small
from batchguard.llm import (decontamination, exact_dedup, language_id, simhash_dedup, source_mix)
from batchguard.llm.common import read_documents, stored
from batchguard.sources.tables import table_path

# Least probability of the predicted language.
LEAST_CERTAINTY = 0.5


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_small(docs, rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that fit no learned language well."""
    found = language_id.identify_languages(docs, language_id.train(docs))
    return without(docs, found.filter((F.col("lang_pred") == language_id.UNDETERMINED)
                                      | (F.col("score") < LEAST_CERTAINTY)))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return without(docs, exact_dedup.find_exact_duplicates(docs).filter("NOT kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, simhash_dedup.find_near_duplicates(docs).filter("doc_id <> component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return without(docs, decontamination.find_contamination(docs, benchmark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by source weight, in the order of the output shards."""
    return source_mix.write_order(docs, source_mix.mix_sources(docs, source_mix.rotating_weights))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_texts),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result to shared storage."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
