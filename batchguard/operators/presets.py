"""The standard order ruleset and a one-row-per-batch view of its verdicts.

The seven rules: complete and unique order ids, totals within [0, 1,000,000],
more than 95% of totals present and within bounds, volume above 90% of the
recent history, and the newest order at most 24 hours old at check time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small
from batchguard.operators import repairs as RP
from batchguard.operators import rules as R
from batchguard.operators.quantiles import exact_lower_quantiles

ORDER_RULES = [
    R.Rule(1, None, "complete_ok", "is_complete", ("order_id",)),
    R.Rule(2, None, "unique_ok", "is_unique", ("order_id",)),
    R.Rule(3, None, "at_least_ok", "values_at_least", ("order_total",), lower_bound=0.0),
    R.Rule(4, None, "at_most_ok", "values_at_most", ("order_total",), upper_bound=1_000_000.0),
    R.Rule(5, None, "compliance_ok", "compliance", ("order_total",), lower_bound=0.0,
           upper_bound=1_000_000.0, threshold=0.95),
    R.Rule(6, None, "volume_ok", "row_count_ratio", threshold=0.90),
    R.Rule(7, None, "fresh_ok", "freshness", ("order_date",), max_age_hours=24.0,
           freshness_mode="latest"),
]


def rule_flags(rows: DataFrame, batches: DataFrame, rules=ORDER_RULES) -> DataFrame:
    """``batch_id, row_count`` and one boolean per rule (named by rule name),
    true when the rule passed."""
    profile, key_sets = R.batch_profile(rows, batches, rules)
    outcomes = R.evaluate(profile, rules, key_sets)
    names = [r.rule_name for r in rules]
    flags = outcomes.groupBy("batch_id").pivot("rule_name", names) \
        .agg(F.first(F.col("outcome") == R.PASSED))
    return profile.select("batch_id", "row_count").join(flags, "batch_id", "left") \
        .select("batch_id", "row_count", *names)


def repair_profile(rows: DataFrame, value: str = "order_total", key: str = "order_id",
                   customer: str = "customer_id") -> DataFrame:
    """Row counts after each repair, plus mean, deviation, lower median and
    distinct customers, per batch of ``rows`` (all repairs are per batch)."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    present = F.when(~F.isnan(value), F.col(value))
    stats = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(present).alias("mean_total"),
        F.stddev_pop(present).alias("stddev_total"),
        F.count_distinct(customer).alias("distinct_customers"))
    median = exact_lower_quantiles(rows.select("batch_id", present.alias(value)), ["batch_id"],
                                   value, [0.5]).select("batch_id", F.col("q0").alias("median_total"))
    parts = [
        count(RP.fix_negatives(rows, value, "remove"), "rows_after_negatives_remove"),
        count(RP.deduplicate(rows, [key]), "rows_after_deduplicate"),
        count(RP.filter_outliers(rows, value, "iqr", 1.5, exact=True), "rows_after_outliers_iqr"),
        count(RP.filter_outliers(rows, value, "zscore", 3.0), "rows_after_outliers_zscore"),
        median,
    ]
    out = stats
    for part in parts:
        out = join_small(out, part, "batch_id", "left")
    counts = ["rows_after_negatives_remove", "rows_after_deduplicate", "rows_after_outliers_iqr",
              "rows_after_outliers_zscore"]
    return out.fillna(0, subset=counts).select(
        "batch_id", "rows", *counts, "mean_total", "stddev_total", "median_total",
        "distinct_customers")
