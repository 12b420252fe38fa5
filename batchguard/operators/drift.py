"""How far a batch's values depart in distribution from its feed's recent batches.

The distance is the largest gap between the two cumulative distributions. It is
exact, yet no batch is ever sorted in one task, and only few values are copied:

1. Values fall into narrow bins that grow with the value. Counts per batch and
   bin give both distributions at every bin's ends, in a table whose size
   follows the number of batches.
2. Inside a bin the gap can exceed that at its ends by no more than the bin's own
   share. Bins that cannot hold the largest gap are done.
3. Only the distinct values of the bins left are sorted, bin by bin, starting
   from the counts below the bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.columns import present_value
from batchguard.functions.joins import cut_lineage, join_small
from batchguard.operators.rules import HISTORY_BATCHES, MIN_HISTORY

# Bins per unit of the logarithm: a bin spans about 0.2% of its values' size.
BINS_PER_UNIT = 500


def value_bin(value: F.Column) -> F.Column:
    """A whole number that never falls as the value grows."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_UNIT)


def history_pairs(batches: DataFrame) -> DataFrame:
    """Each batch (``target``) with itself and the up to 10 batches before it in its feed.

    Columns: target, batch_id and own (whether the two are the same).
    """
    place = F.row_number().over(Window.partitionBy("source").orderBy("period_start", "batch_id"))
    placed = batches.select("batch_id", "source", place.alias("_place"))
    later = placed.select("batch_id", "source", F.explode(
        F.sequence(F.col("_place"), F.col("_place") + HISTORY_BATCHES)).alias("_place"))
    target = placed.select(F.col("batch_id").alias("target"), "source", "_place")
    return later.join(target, ["source", "_place"]).select(
        "target", "batch_id", (F.col("target") == F.col("batch_id")).alias("own"))


def sides(counts: DataFrame, by: list[str]) -> DataFrame:
    """Counts per target, of the batch itself and of its history."""
    return counts.groupBy("target", *by).agg(
        F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("own_n"),
        F.sum(F.when(~F.col("own"), F.col("n")).otherwise(0)).alias("history_n"))


def distribution_drift(rows: DataFrame, batches: DataFrame, value: str = "order_total") -> DataFrame:
    """``batch_id, totals, history_totals, distance`` for every batch of ``batches``.

    Only present values count (neither NULL nor NaN), repeated rows each time.
    The history is the pool of all values of the up to 10 batches before it in
    the same feed. The distance is NULL if the batch or its history has no
    values, or if fewer than 3 earlier batches exist.
    """
    pairs = cut_lineage(history_pairs(batches))
    values = rows.select("batch_id", present_value(value, rows.schema[value].dataType).alias("v")) \
        .filter("v IS NOT NULL").withColumn("bin", value_bin(F.col("v")))
    histogram = cut_lineage(values.groupBy("batch_id", "bin").agg(F.count(F.lit(1)).alias("n")))
    bins = sides(pairs.join(histogram, "batch_id"), ["bin"])

    whole = Window.partitionBy("target")
    below = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("*", *[F.coalesce(F.sum(f"{s}_n").over(below), F.lit(0)).alias(f"{s}_below")
                              for s in ("own", "history")],
                       *[F.sum(f"{s}_n").over(whole).alias(f"{s}_all") for s in ("own", "history")])
    bins = bins.filter("own_all > 0 AND history_all > 0")
    start = F.col("own_below") / F.col("own_all") - F.col("history_below") / F.col("history_all")
    rise, fall = F.col("own_n") / F.col("own_all"), F.col("history_n") / F.col("history_all")
    end = ((F.col("own_below") + F.col("own_n")) / F.col("own_all")
           - (F.col("history_below") + F.col("history_n")) / F.col("history_all"))
    bins = bins.select("*", F.abs(end).alias("gap"),
                       F.greatest(F.abs(start + rise), F.abs(start - fall)).alias("most"))
    bins = cut_lineage(bins.withColumn("reached", F.max("gap").over(whole)))

    # A little slack, so that rounding never rules out the bin with the largest gap.
    left = bins.filter("most > reached - 1e-12 AND own_n > 0 AND history_n > 0")
    wanted = left.select("target", "bin").join(pairs, "target")
    distinct = values.groupBy("batch_id", "bin", "v").agg(F.count(F.lit(1)).alias("n"))
    inside = sides(join_small(distinct, wanted, ["batch_id", "bin"]), ["bin", "v"])
    upto = Window.partitionBy("target", "bin").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = inside.select("target", "bin", *[F.sum(f"{s}_n").over(upto).alias(f"{s}_upto")
                                              for s in ("own", "history")])
    inside = inside.join(left.drop("own_n", "history_n"), ["target", "bin"])
    gaps = inside.select("target", F.abs(
        (F.col("own_below") + F.col("own_upto")) / F.col("own_all")
        - (F.col("history_below") + F.col("history_upto")) / F.col("history_all")).alias("gap"))
    distance = gaps.unionByName(bins.select("target", "gap")).groupBy("target").agg(
        F.max("gap").alias("distance"))

    counts = totals(pairs, histogram)
    return batches.select("batch_id").join(counts, "batch_id", "left").join(
        distance.withColumnRenamed("target", "batch_id"), "batch_id", "left").select(
        "batch_id", F.coalesce("totals", F.lit(0)).alias("totals"),
        F.coalesce("history_totals", F.lit(0)).alias("history_totals"),
        F.when(F.col("earlier") >= MIN_HISTORY, F.col("distance")).alias("distance"))


def totals(pairs: DataFrame, histogram: DataFrame) -> DataFrame:
    """Numbers of values in the batch and its history, and of earlier batches."""
    counts = histogram.groupBy("batch_id").agg(F.sum("n").alias("n"))
    return pairs.join(counts, "batch_id", "left").groupBy(F.col("target").alias("batch_id")).agg(
        F.sum(F.when(F.col("own"), F.col("n"))).alias("totals"),
        F.sum(F.when(~F.col("own"), F.col("n"))).alias("history_totals"),
        F.count_if(~F.col("own")).alias("earlier"))
