"""Readers for the landed order rows and the control tables.

Every reader declares its schema: a file whose columns are missing or typed
differently is refused before any job output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or carries it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_declared(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise if a declared column is missing from ``found`` or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema after checking the file's own schema.

    Columns the declaration does not name pass through unchanged.
    """
    found = spark.read.parquet(path).schema
    check_declared(found, declared, path)
    extra = [f for f in found.fields if f.name not in declared.fieldNames()]
    return spark.read.schema(T.StructType(list(declared.fields) + extra)).parquet(path)


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "raw_orders"), schemas.RAW_ORDERS)


def read_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "load_batches"), schemas.LOAD_BATCHES)


def read_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that landed and were checked; ``checked_at`` is their "now"."""
    return read_load_batches(spark, data_dir).filter(F.col("checked_at").isNotNull())


def read_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "quality_rules"), schemas.QUALITY_RULES)


def read_diagnosis_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "diagnosis_replies"), schemas.DIAGNOSIS_REPLIES)


def read_past_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "past_incidents"), schemas.INCIDENTS)
