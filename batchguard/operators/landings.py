"""Announced against received deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.rules import distinct_name, key_counts


def reconcile(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch that was announced or has rows, with what became of it.

    A file sent again under its own name adds repeated rows (equal sequence
    numbers) but no file. ``status``: UNEXPECTED (never announced), MISSING (no
    rows, never landed), EMPTY (landed without rows), SHORT or SURPLUS (fewer or
    more files than announced), else COMPLETE.
    """
    received = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_received")).join(
        key_counts(rows, [], ["source_file", "ingest_seq"]), "batch_id")
    announced = batches.select("batch_id", "source", "period_start", "landed_at",
                               F.col("file_count").alias("files_announced"), F.lit(True).alias("_known"))
    both = announced.join(received, "batch_id", "full")
    files = F.coalesce(distinct_name("source_file"), F.lit(0))
    n = F.coalesce("rows_received", F.lit(0))
    status = (F.when(F.col("_known").isNull(), "UNEXPECTED")
              .when((n == 0) & F.col("landed_at").isNull(), "MISSING")
              .when(n == 0, "EMPTY")
              .when(files < F.col("files_announced"), "SHORT")
              .when(files > F.col("files_announced"), "SURPLUS")
              .otherwise("COMPLETE"))
    return both.select(
        "batch_id", "source", "period_start", "files_announced", files.alias("files_received"),
        n.alias("rows_received"),
        (n - F.coalesce(distinct_name("ingest_seq"), F.lit(0))).alias("repeated_rows"),
        status.alias("status"))
