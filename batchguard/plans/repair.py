"""Repair jobs over every batch of the landed order rows.

Each job applies one repair to all batches at once, per batch, and returns
the repaired rows. They are the building blocks the fix route uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.operators import repairs as RP
from batchguard.session import shared_dir, zone_root
from batchguard.sources import tables, zones

DEDUP_COLUMNS = ["batch_id", "order_id", "ingest_seq", "customer_id", "order_total", "order_date",
                 "units", "currency", "source_file"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return tables.read_raw_orders(spark, data_dir)


def fill_nulls_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing totals filled with their batch's mean total."""
    return RP.fill_nulls(_raw(spark, data_dir), "order_total", "mean")


def fill_nulls_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median per batch (rank error well under 0.01)."""
    return RP.fill_nulls(_raw(spark, data_dir), "order_total", "median", exact=False)


def fill_nulls_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing totals filled with their batch's exact lower median."""
    return RP.fill_nulls(_raw(spark, data_dir), "order_total", "median", exact=True)


def fill_nulls_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing totals filled with their batch's most frequent total (smallest on ties)."""
    return RP.fill_nulls(_raw(spark, data_dir), "order_total", "mode")


def fill_nulls_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing totals set to 0."""
    return RP.fill_nulls(_raw(spark, data_dir), "order_total", "constant", value=0.0)


def negatives_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or negative total removed."""
    return RP.fix_negatives(_raw(spark, data_dir), "order_total", "remove")


def negatives_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative totals replaced by their magnitude."""
    return RP.fix_negatives(_raw(spark, data_dir), "order_total", "absolute")


def negatives_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative totals set to 0."""
    return RP.fix_negatives(_raw(spark, data_dir), "order_total", "zero")


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any one row per batch and order_id."""
    return RP.deduplicate(_raw(spark, data_dir), ["order_id"]).select(*DEDUP_COLUMNS)


def deduplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact repeated rows (re-sent files)."""
    return RP.deduplicate(_raw(spark, data_dir), None)


def deduplicate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arriving row per batch and order_id."""
    return RP.deduplicate(_raw(spark, data_dir), ["order_id"], keep="first").select(*DEDUP_COLUMNS)


def deduplicate_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest arriving row per batch and order_id, so corrections win."""
    return RP.deduplicate(_raw(spark, data_dir), ["order_id"], keep="last").select(*DEDUP_COLUMNS)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences (k = 1.5) from sketch quartiles."""
    return RP.filter_outliers(_raw(spark, data_dir), "order_total", "iqr", 1.5, exact=False)


def outliers_iqr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside their batch's exact interquartile fences (k = 1.5) removed."""
    return RP.filter_outliers(_raw(spark, data_dir), "order_total", "iqr", 1.5, exact=True)


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than 3 sample deviations from their batch mean removed."""
    return RP.filter_outliers(_raw(spark, data_dir), "order_total", "zscore", 3.0)


def type_cast_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast units text to int (plain integers only), flag failed casts.

    The cast rows have a new schema, so they are written to their own zone,
    apart from batches of the old schema; failed casts are counted per batch
    from the written rows, in a small report beside them (one table for the
    whole run, as the job casts every batch).
    """
    raw = _raw(spark, data_dir)
    cast = RP.cast_plain_int(raw, "units")
    root = zone_root(spark, data_dir)
    zones.refuse_overlap(root, data_dir)
    zones.overwrite_partitions(cast, f"{root}/cast_units", ["batch_id"])
    back = spark.read.parquet(f"{root}/cast_units").select(*cast.columns)
    report = back.groupBy("batch_id").agg(F.count_if("cast_failed").alias("cast_failures"))
    report.write.mode("overwrite").parquet(f"{root}/cast_units_report")
    return back
