"""Repairs applied per batch: fill missing values, fix negative values, remove
duplicates, filter outliers, cast text to integers.

Statistics (mean, median, mode, quartiles, deviation) are aggregated per
batch with map-side partial aggregation and joined back to the rows through
a size-checked broadcast; nothing is collected to the driver and no batch is
ever gathered into one task. Missing means NULL, or NaN in a floating column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.functions.columns import is_floating, missing, plain_int, present, present_value
from batchguard.functions.joins import join_small
from batchguard.operators.quantiles import approx_quantiles, exact_lower_quantiles

BY = ("batch_id",)

FILL_STRATEGIES = ("mean", "median", "mode", "constant")
SIGN_ACTIONS = ("remove", "absolute", "zero")
OUTLIER_METHODS = ("iqr", "zscore")
DEFAULT_THRESHOLD = {"iqr": 1.5, "zscore": 3.0}

# Sketch accuracy of the approximate variants: rank error 1/accuracy, well
# inside the 0.01 the approximate repairs promise.
APPROX_ACCURACY = 1_000


def _dtype(rows: DataFrame, column: str) -> T.DataType:
    if column not in rows.columns:
        raise ValueError(f"no column {column!r}")
    return rows.schema[column].dataType


def _present_values(rows: DataFrame, by, column: str) -> DataFrame:
    dtype = _dtype(rows, column)
    return rows.select(*by, present_value(column, dtype).alias(column))


def fill_nulls(rows: DataFrame, column: str, strategy: str = "mean", value=None,
               by=BY, exact: bool = True) -> DataFrame:
    """Replace missing values of ``column`` per batch; present values are unchanged.

    mean: mean of present values; median: the lower median (exact) or a
    sketch median; mode: most frequent present value, the smallest on ties;
    constant: ``value``. A batch without present values stays unchanged.
    """
    by = list(by)
    dtype = _dtype(rows, column)
    c = F.col(column)
    if strategy == "constant":
        if value is None:
            raise ValueError("constant fill needs a value")
        fill = value if isinstance(value, Column) else F.lit(value)
        return rows.withColumn(column, F.when(missing(column, dtype), fill.cast(dtype)).otherwise(c))
    vals = _present_values(rows, by, column)
    if strategy == "mean":
        stats = vals.groupBy(*by).agg(F.avg(column).alias("_fill"))
    elif strategy == "median":
        if exact:
            stats = exact_lower_quantiles(vals, by, column, [0.5]).select(*by, F.col("q0").alias("_fill"))
        else:
            stats = approx_quantiles(vals, by, column, [0.5], APPROX_ACCURACY) \
                .select(*by, F.col("q0").alias("_fill"))
    elif strategy == "mode":
        counts = vals.filter(c.isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("_n"))
        best = F.max(F.struct(F.col("_n"), (-c).alias("_neg")))
        stats = counts.groupBy(*by).agg(best.alias("_best")) \
            .select(*by, (-F.col("_best._neg")).alias("_fill"))
    else:
        raise ValueError(f"unknown fill strategy {strategy!r}")
    out = join_small(rows, stats, by, "left")
    filled = F.when(missing(column, dtype) & F.col("_fill").isNotNull(), F.col("_fill").cast(dtype)) \
        .otherwise(c)
    return out.withColumn(column, filled).select(*rows.columns)


def fix_negatives(rows: DataFrame, column: str, action: str = "remove",
                  keep_missing: bool = False) -> DataFrame:
    """remove: keep rows with a present value >= 0 (missing rows go too unless
    ``keep_missing``); absolute: negatives become their magnitude; zero:
    negatives become 0. Other values stay as they are."""
    dtype = _dtype(rows, column)
    c = F.col(column)
    if action == "remove":
        keep = present(column, dtype) & (c >= 0)
        if keep_missing:
            keep = keep | missing(column, dtype)
        return rows.filter(keep)
    if action == "absolute":
        fixed = -c
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            # The most negative integer has no magnitude in its own type.
            fixed = F.try_subtract(F.lit(0).cast(dtype), c)
        return rows.withColumn(column, F.when(c < 0, fixed).otherwise(c))
    if action == "zero":
        return rows.withColumn(column, F.when(c < 0, F.lit(0).cast(dtype)).otherwise(c))
    raise ValueError(f"unknown sign action {action!r}")


def deduplicate(rows: DataFrame, keys=None, keep: str | None = None,
                order_by=("ingest_seq",), by=BY) -> DataFrame:
    """One row per batch and key; NULL keys of a batch form one group.

    keys None or empty: whole-row duplicates. keep None: any one row of each
    group; "first"/"last": the row with the smallest/largest ``order_by``.
    Kept rows are unchanged; keys never merge across batches.
    """
    by = list(by)
    cols = rows.columns
    if not keys:
        return rows.distinct()
    group = by + [k for k in keys if k not in by]
    for k in group:
        _dtype(rows, k)
    if keep is None:
        return rows.dropDuplicates(group)
    for k in order_by:
        _dtype(rows, k)
    if keep not in ("first", "last"):
        raise ValueError(f"unknown keep {keep!r}")
    pick = F.min_by if keep == "first" else F.max_by
    order = F.struct(*[F.col(o) for o in order_by])
    return rows.groupBy(*group).agg(pick(F.struct(*cols), order).alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in cols])


def filter_outliers(rows: DataFrame, column: str, method: str = "iqr",
                    threshold: float | Column | None = None, by=BY, exact: bool = True) -> DataFrame:
    """Keep rows whose value is present and inside the batch's fences.

    iqr: [q1 - k*iqr, q3 + k*iqr] from exact lower quartiles (or sketch
    quartiles), k = 1.5 by default. zscore: within k sample deviations of the
    mean, k = 3 by default; a zero or undefined deviation keeps every present
    value. Rows with a missing value are dropped. ``threshold`` may be a
    column of the rows, so batches can carry their own k.
    """
    by = list(by)
    dtype = _dtype(rows, column)
    if method not in OUTLIER_METHODS:
        raise ValueError(f"unknown outlier method {method!r}")
    if isinstance(threshold, Column):
        k = threshold
    else:
        k = F.lit(DEFAULT_THRESHOLD[method] if threshold is None else float(threshold))
    vals = _present_values(rows, by, column)
    c = F.col(column)
    if method == "iqr":
        if exact:
            q = exact_lower_quantiles(vals, by, column, [0.25, 0.75])
        else:
            q = approx_quantiles(vals, by, column, [0.25, 0.75], APPROX_ACCURACY)
        stats = q.select(*by, F.col("q0").alias("_q1"), F.col("q1").alias("_q3"))
        iqr = F.col("_q3") - F.col("_q1")
        keep = c.between(F.col("_q1") - k * iqr, F.col("_q3") + k * iqr)
    else:
        stats = vals.groupBy(*by).agg(F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s"))
        keep = (F.col("_s").isNull() | (F.col("_s") == 0) |
                (F.abs(c - F.col("_m")) <= k * F.col("_s")))
    out = join_small(rows.filter(present(column, dtype)), stats, by, "inner")
    return out.filter(keep).select(*rows.columns)


def cast_plain_int(rows: DataFrame, column: str = "units", flag: str = "cast_failed") -> DataFrame:
    """Text to int where it is a plain integer, else NULL; ``flag`` marks values
    that were present but could not be cast."""
    _dtype(rows, column)
    cast = plain_int(column)
    cols = [cast.alias(column) if c == column else F.col(c) for c in rows.columns]
    return rows.select(*cols, (F.col(column).isNotNull() & cast.isNull()).alias(flag))


def floating_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if is_floating(f.dataType)]
