"""Helpers shared by the corpus operators: words, row buckets, stored intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.session import shared_dir
from batchguard.sources.tables import table_path

# ASCII white space; every other character belongs to a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def words(text: Column) -> Column:
    """The words of a text as an array; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def bucket(key: Column, buckets: int) -> Column:
    """crc32 of the key written as text, modulo ``buckets``: a stable split of rows.

    A row without a key is in bucket 0.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % buckets, F.lit(0))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder nobody has used yet, in the storage that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def collected(df: DataFrame):
    """A table of known size as pandas, passed on in Arrow batches instead of rows."""
    return df.toArrow().to_pandas()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage once and go on from the written rows.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
