"""How strict each rule's limit could be, learned from the values of checked batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators.quantiles import exact_lower_quantiles
from batchguard.operators.rules import PASSED

# The column of the rules table that holds the limit of each kind of rule.
LIMIT_COLUMNS = {"values_at_least": "lower_bound", "values_at_most": "upper_bound",
                 "compliance": "threshold", "row_count_ratio": "threshold",
                 "freshness": "max_age_hours"}

# Kinds whose values must stay below the limit; the others must stay above it.
UPPER_LIMITS = ("values_at_most", "freshness")


def suggest_limits(rules: DataFrame, outcomes: DataFrame, met_by: float = 0.95) -> DataFrame:
    """The strictest limit that ``met_by`` of the batches meet, for every enabled rule
    that has a limit; always a measured value, NULL if no batch has one.

    Lower limits are found like upper ones, on the negated values.
    """
    limited = rules.filter(F.col("enabled") & F.col("rule_kind").isin(*LIMIT_COLUMNS))
    current = F.coalesce(*[F.when(F.col("rule_kind") == kind, F.col(column))
                           for kind, column in LIMIT_COLUMNS.items()])
    sign = F.when(F.col("rule_kind").isin(*UPPER_LIMITS), 1.0).otherwise(-1.0)
    measured = outcomes.select("rule_id", (sign * F.col("actual_value")).alias("_value"))
    reached = exact_lower_quantiles(measured, ["rule_id"], "_value", [met_by])
    judged = outcomes.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("batches"), F.count("actual_value").alias("measured"),
        F.avg((F.col("outcome") == PASSED).cast("double")).alias("pass_rate"))
    out = limited.join(judged, "rule_id", "left").join(reached, "rule_id", "left")
    return out.select(
        "rule_id", "context", "rule_name", current.alias("current_limit"),
        F.coalesce("batches", F.lit(0)).alias("batches"), "pass_rate",
        F.coalesce("measured", F.lit(0)).alias("measured"), (sign * F.col("q0")).alias("suggested_limit"))
