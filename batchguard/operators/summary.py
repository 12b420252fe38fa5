"""Per-batch summaries of rule outcomes and the publish / diagnose gate.

Outcome tables hold one row per batch and rule, so everything here works on
a table whose size follows the number of batches, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.functions.columns import decimal_text
from batchguard.operators.rules import ANOMALY, FAILED, PASSED

ISSUE_OUTCOMES = (FAILED, ANOMALY)


def rule_issues(outcomes: DataFrame) -> DataFrame:
    """Failed and anomalous outcomes only."""
    return outcomes.filter(F.col("outcome").isin(*ISSUE_OUTCOMES))


def quality_summary(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Outcome counts by kind for every batch of ``batches`` (0 when it has none)."""
    counts = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rules"),
        F.count_if(F.col("outcome") == PASSED).alias("passed_rules"),
        F.count_if(F.col("outcome") == FAILED).alias("failed_rules"),
        F.count_if(F.col("outcome") == ANOMALY).alias("anomalies_detected"))
    cols = ["total_rules", "passed_rules", "failed_rules", "anomalies_detected"]
    return (batches.select("batch_id").join(counts, "batch_id", "left")
            .fillna(0, subset=cols))


def issue_details(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Failed and anomalous rules of each batch, by ascending rule name.

    ``issues`` elements carry the rule name, the outcome and the actual value
    as decimal text (NULL when absent); a batch without issues gets [].
    """
    issue = F.when(F.col("outcome").isin(*ISSUE_OUTCOMES), F.struct(
        F.col("rule_name").alias("rule"), F.col("outcome").alias("outcome"),
        decimal_text("actual_value").alias("actual_value")))
    lists = outcomes.groupBy("batch_id").agg(F.sort_array(F.collect_list(issue)).alias("issues"))
    empty = F.array().cast("array<struct<rule:string,outcome:string,actual_value:string>>")
    out = batches.select("batch_id").join(lists, "batch_id", "left") \
        .withColumn("issues", F.coalesce("issues", empty))
    return out.select("batch_id", F.size("issues").cast("bigint").alias("issue_count"),
                      F.transform("issues", lambda x: x["rule"]).alias("issue_rules"),
                      "issues")


def with_gate(summary: DataFrame, hold_anomalies: bool = False) -> DataFrame:
    """Add ``publishable`` and ``needs_diagnosis``.

    Publishing looks at failures only (anomalies do not block it unless
    ``hold_anomalies``); diagnosis is needed on any failure or anomaly.
    """
    publishable = F.col("failed_rules") == 0
    if hold_anomalies:
        publishable = publishable & (F.col("anomalies_detected") == 0)
    return summary.withColumn("publishable", publishable).withColumn(
        "needs_diagnosis", (F.col("failed_rules") > 0) | (F.col("anomalies_detected") > 0))


def summary_records(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """The stored summary: four counts and ``anomaly_details`` per batch."""
    details = issue_details(outcomes, batches).select(
        "batch_id", F.col("issues").alias("anomaly_details"))
    return quality_summary(outcomes, batches).join(details, "batch_id")
