"""Batch profiles (analyzers) and anomaly flags against each feed's history.

A profile is one aggregation per batch with map-side partial aggregation;
the hot marketplace account that appears in every batch collapses to one row
per task before the shuffle. History is read through windows over the small
per-batch table, ordered by period, so a batch never sees its own or later
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.columns import present, present_value
from batchguard.operators.rules import HISTORY_BATCHES, MIN_HISTORY, distinct_name, key_counts

PROFILE_METRICS = ("row_count", "completeness", "mean_total", "stddev_total", "distinct_customers")

# Relative standard deviation of the distinct-count sketch; HyperLogLog++
# registers merge by maximum, so the estimate is the same for any row order
# or partitioning.
APPROX_DISTINCT_RSD = 0.01


def batch_metrics(rows: DataFrame, batches: DataFrame, value: str = "order_total",
                  key: str = "customer_id") -> DataFrame:
    """Rows, completeness, mean, population deviation and distinct keys per batch."""
    dtype = rows.schema[value].dataType
    v = present_value(value, dtype)
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(present(value, dtype)).alias("_present"),
        F.avg(v).alias("mean_total"),
        F.stddev_pop(v).alias("stddev_total"))
    distinct = key_counts(rows, [], [key]).select(
        "batch_id", F.col(distinct_name(key)).alias("distinct_customers"))
    agg = agg.join(distinct, "batch_id", "left")
    out = batches.select("batch_id").join(agg, "batch_id", "left") \
        .fillna(0, subset=["row_count", "_present", "distinct_customers"])
    return out.select(
        "batch_id", "row_count",
        F.when(F.col("row_count") > 0, F.col("_present") / F.col("row_count")).alias("completeness"),
        F.col("mean_total").cast("double"), F.col("stddev_total").cast("double"),
        "distinct_customers")


def approx_distinct(rows: DataFrame, batches: DataFrame, key: str = "customer_id",
                    rsd: float = APPROX_DISTINCT_RSD, name: str = "approx_distinct_customers") -> DataFrame:
    """Sketch-based distinct count per batch, 0 for a batch without rows."""
    agg = rows.groupBy("batch_id").agg(F.approx_count_distinct(key, rsd).alias(name))
    return batches.select("batch_id").join(agg, "batch_id", "left").fillna(0, subset=[name])


def rolling_baseline(long: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``baseline_n``, ``baseline_mean`` and ``baseline_sd`` (sample) of
    ``value`` over up to 10 immediately earlier batches of the same ``keys``
    by period start; NULL values are skipped, and mean and deviation are NULL
    with fewer than 3 values. The window runs over one row per batch."""
    w = (Window.partitionBy(*keys).orderBy("period_start", "batch_id")
         .rowsBetween(-HISTORY_BATCHES, -1))
    n = F.count("value").over(w)
    enough = n >= MIN_HISTORY
    return long.withColumns({
        "baseline_n": n,
        "baseline_mean": F.when(enough, F.avg("value").over(w)),
        "baseline_sd": F.when(enough, F.stddev_samp("value").over(w)),
        # The value of a history that never changed; an average can be off by rounding.
        "baseline_constant": F.when(enough & (F.min("value").over(w) == F.max("value").over(w)),
                                    F.min("value").over(w))})


def metric_anomalies(metrics: DataFrame, batches: DataFrame,
                     names: tuple = PROFILE_METRICS, k: float = 3.0) -> DataFrame:
    """Flag metric values more than ``k`` sample deviations from their history.

    History is the same metric of up to 10 immediately earlier batches of the
    same source by period start, NULLs skipped, at least 3 values needed. A
    zero deviation flags any change; a NULL value is never flagged.
    """
    long = metrics.select("batch_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])).alias("m")).select("batch_id", "m.metric", "m.value")
    long = long.join(batches.select("batch_id", "source", "period_start"), "batch_id")
    long = rolling_baseline(long, ["source", "metric"])
    mean, sd = F.col("baseline_mean"), F.col("baseline_sd")
    diff = F.abs(F.col("value") - mean)
    flagged = F.coalesce(mean.isNotNull() & F.col("value").isNotNull() &
                         F.when(F.col("baseline_constant").isNotNull(),
                                F.col("value") != F.col("baseline_constant"))
                         .otherwise(diff > F.lit(k) * sd), F.lit(False))
    return long.select("batch_id", "metric", "value", "baseline_mean", "baseline_sd",
                       flagged.alias("flagged"))


def metric_trend(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Published analyzer values with each feed's rolling baseline and a z-score.

    ``history``: context, batch_id, metric, value. The z-score is the
    distance from the baseline mean in sample deviations, NULL without a
    baseline or with a zero deviation.
    """
    long = history.join(batches.select("batch_id", "source", "period_start"), "batch_id")
    long = rolling_baseline(long, ["context", "source", "metric"])
    sd = F.col("baseline_sd")
    z = F.when(sd > 0, (F.col("value") - F.col("baseline_mean")) / sd)
    return long.select("context", "source", "batch_id", "period_start", "metric", "value",
                       "baseline_mean", "baseline_sd", z.alias("z_score"))
