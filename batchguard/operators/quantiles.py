"""Per-group quantiles that scale to a group holding a third of all rows.

Approximate quantiles come from Spark's mergeable quantile sketch
(``percentile_approx``), which aggregates map-side like any other aggregate.

Exact lower quantiles (the value at rank ceil(p*n) of the sorted present
values) never gather a whole group in one task. They take three steps:

1. a sketch with rank error eps brackets every wanted rank: the values at
   p - 3*eps and p + 3*eps surely enclose the exact quantile;
2. one aggregation counts, per group, the values below the bracket and the
   occurrences of each distinct value inside it (a band of about 6*eps*n
   values, repeated values collapsed map-side);
3. a running count over the band, which is small, finds the exact value.

When a group is so large that even its band is big (a batch holding a third
of all rows), refinement rounds first narrow the bracket: each round counts
the values below it and sketches a fine percentile grid of the values
strictly inside it, and the grid points around the wanted rank become the new
bracket. Rounds go on until every band is small.

The counts also show whether a bracket holds its rank. One that does not is
opened to all values of its group and narrowed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small, measured

# Sketch accuracy used to bracket exact quantiles: rank error 1/accuracy.
BRACKET_ACCURACY = 10_000
BRACKET_MARGIN = 3

# Largest band of values one group may rank in a task; wider bands are
# narrowed by refinement rounds, each sketching this many grid intervals.
BAND_LIMIT = 2_000_000
GRID_POINTS = 1_000


def approx_quantiles(rows: DataFrame, by: list[str], value: str, probs: list[float],
                     accuracy: int) -> DataFrame:
    """Sketch quantiles per group: columns ``by`` and ``q0, q1, ...``."""
    arr = F.percentile_approx(value, list(probs), accuracy)
    out = rows.filter(F.col(value).isNotNull()).groupBy(*by).agg(arr.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def exact_lower_quantiles(rows: DataFrame, by: list[str], value: str, probs: list[float],
                          band_limit: int = BAND_LIMIT) -> DataFrame:
    """Exact lower quantiles per group: columns ``by``, ``n`` and ``q0, q1, ...``.

    ``value`` must already be NULL where missing; groups without values are
    absent. While the widest band could exceed ``band_limit`` values,
    refinement rounds narrow the brackets, so the final ranking never holds
    more than about ``band_limit`` values of one group in a task.
    """
    eps = 1.0 / BRACKET_ACCURACY
    edges = []
    for p in probs:
        edges += [max(p - BRACKET_MARGIN * eps, 0.0), min(p + BRACKET_MARGIN * eps, 1.0)]
    vals = rows.select(*by, value).filter(F.col(value).isNotNull())
    sketch = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, edges, BRACKET_ACCURACY).alias("_edge"))
    sketch, groups = measured(sketch)
    parts = []
    for i, p in enumerate(probs):
        lo, hi = F.col("_edge")[2 * i], F.col("_edge")[2 * i + 1]
        parts.append(sketch.select(*by, F.lit(i).alias("_i"), lo.alias("_lo"), hi.alias("_hi"),
                                   F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("n")))
                                   .cast("bigint").alias("_k")))
    brackets = reduce(DataFrame.unionByName, parts)
    widest = (sketch.agg(F.max("n")).first()[0] or 0) * 2 * BRACKET_MARGIN * eps
    brackets, _ = measured(brackets)
    pairs = groups * len(probs)
    while True:
        while widest > band_limit:
            brackets, widest = _refine(vals, brackets, by, value, pairs)
        band, _ = measured(_band(vals, brackets, by, value, pairs))
        held = band.groupBy(*by, "_i", "_k").agg(
            F.sum("_below").alias("_below"),
            F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("_inside"))
        if held.filter((F.col("_k") <= F.col("_below"))
                       | (F.col("_k") > F.col("_below") + F.col("_inside"))).isEmpty():
            break
        brackets, widest = _refine(vals, brackets, by, value, pairs)

    w_group = Window.partitionBy(*by, "_i")
    w_run = w_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.select(
        *by, "_i", "_k", "_v",
        (F.sum("_below").over(w_group) +
         F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).over(w_run)).alias("_rank"))
    picked = ranked.filter(F.col("_v").isNotNull() & (F.col("_rank") >= F.col("_k"))) \
        .groupBy(*by, "_i").agg(F.min("_v").alias("_q"))
    wide = picked.groupBy(*by).pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    wide = wide.select(*by, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
    return sketch.select(*by, "n").join(wide, by, "left")


def _band(vals: DataFrame, brackets: DataFrame, by: list[str], value: str, rows: int) -> DataFrame:
    """Occurrences of each distinct value inside the brackets, and of all values below."""
    v = F.col(value)
    in_band = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return join_small(vals, brackets, by, "inner", rows=rows).groupBy(
        *by, "_i", "_k", F.when(in_band, v).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(v < F.col("_lo")).alias("_below"))


def _refine(vals: DataFrame, brackets: DataFrame, by: list[str], value: str, rows: int):
    """One refinement round; returns the new brackets and the widest band they may hold.

    The wanted rank lies on an end of its bracket, which then is the answer, or
    strictly inside, where the points of a percentile grid around it (with the
    sketch's margin) are the new ends. Repeats of an end never count as inside,
    so every round narrows the band. A bracket without its rank is opened to all
    values of the group.
    """
    eps = 1.0 / BRACKET_ACCURACY
    grid = [j / GRID_POINTS for j in range(GRID_POINTS + 1)]
    v, lo, hi, k = F.col(value), F.col("_lo"), F.col("_hi"), F.col("_k")
    strictly = (v > lo) & (v < hi)
    stats = join_small(vals, brackets, by, "inner", rows=rows).groupBy(
        *by, "_i", "_k", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.count_if(v < lo).alias("_below"), F.count_if(v <= lo).alias("_to_lo"),
        F.count_if(v <= hi).alias("_to_hi"), F.count_if(strictly).alias("_inside"),
        F.percentile_approx(F.when(strictly, v), grid, BRACKET_ACCURACY).alias("_grid"))
    share = F.try_divide(k - F.col("_to_lo"), F.col("_inside"))
    j_lo = F.greatest(F.lit(0), F.floor((share - BRACKET_MARGIN * eps) * GRID_POINTS))
    j_hi = F.least(F.lit(GRID_POINTS), F.ceil((share + BRACKET_MARGIN * eps) * GRID_POINTS))
    missed = (k <= F.col("_below")) | (k > F.col("_to_hi"))
    on_lo, on_hi = k <= F.col("_to_lo"), k > F.col("_to_lo") + F.col("_inside")

    def end(opened: str, point: F.Column) -> F.Column:
        return (F.when(missed, F.col(opened)).when(on_lo, lo).when(on_hi, hi)
                .otherwise(F.get("_grid", point.cast("int"))))

    width = (F.when(missed, F.col("_n")).when(on_lo | on_hi, 0)
             .otherwise(F.col("_inside") * (2.0 / GRID_POINTS + 2 * BRACKET_MARGIN * eps)))
    refined, _ = measured(stats.select(*by, "_i", "_k", end("_min", j_lo).alias("_lo"),
                                       end("_max", j_hi).alias("_hi"), width.alias("_width")))
    return refined.drop("_width"), refined.agg(F.max("_width")).first()[0] or 0
