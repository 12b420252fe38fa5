"""Safety guardrails and routing of diagnoses.

Three guardrails, in fixed precedence, the last applicable one winning:
a critical diagnosis is never auto-fixed, a low-confidence auto-fix becomes
an alert, and a batch where more than a share of its rules failed is
quarantined (even when critical). The route follows the guarded action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MSG_CRITICAL = "Critical issues require human review"
MSG_CONFIDENCE = "Confidence too low for auto-fix"
MSG_FAILURE_RATIO = "Too many rules failed - quarantining data"

MAX_FAILED_RATIO = 0.1
MIN_CONFIDENCE = 0.8


def critical_guard(severity: Column, action: Column) -> tuple[Column, Column]:
    hit = severity == "critical"
    return F.when(hit, F.lit("ALERT_ONLY")).otherwise(action), F.when(hit, F.lit(MSG_CRITICAL))


def confidence_guard(action: Column, confidence: Column,
                     min_confidence: float = MIN_CONFIDENCE) -> tuple[Column, Column]:
    hit = (action == "AUTO_FIX") & (confidence < F.lit(min_confidence))
    return F.when(hit, F.lit("ALERT_ONLY")).otherwise(action), F.when(hit, F.lit(MSG_CONFIDENCE))


def failure_ratio_hit(failed: Column, total: Column, max_failed_ratio: float = MAX_FAILED_RATIO) -> Column:
    """More than ``max_failed_ratio`` of the batch's rules failed (rules, not rows)."""
    return (total > 0) & (F.try_divide(failed, total) > F.lit(max_failed_ratio))


def failure_ratio_guard(action: Column, failed: Column, total: Column,
                        max_failed_ratio: float = MAX_FAILED_RATIO) -> tuple[Column, Column]:
    hit = failure_ratio_hit(failed, total, max_failed_ratio)
    return F.when(hit, F.lit("QUARANTINE")).otherwise(action), F.when(hit, F.lit(MSG_FAILURE_RATIO))


def guarded(severity: Column, action: Column, confidence: Column, failed: Column, total: Column,
            max_failed_ratio: float = MAX_FAILED_RATIO,
            min_confidence: float = MIN_CONFIDENCE) -> tuple[Column, Column]:
    """(recommended_action, guardrail_applied) after all three guardrails."""
    ratio = failure_ratio_hit(failed, total, max_failed_ratio)
    critical = severity == "critical"
    low = (action == "AUTO_FIX") & (confidence < F.lit(min_confidence))
    new_action = (F.when(ratio, F.lit("QUARANTINE")).when(critical, F.lit("ALERT_ONLY"))
                  .when(low, F.lit("ALERT_ONLY")).otherwise(action))
    message = (F.when(ratio, F.lit(MSG_FAILURE_RATIO)).when(critical, F.lit(MSG_CRITICAL))
               .when(low, F.lit(MSG_CONFIDENCE)))
    return new_action, message


def route(action: Column, confidence: Column, min_confidence: float = MIN_CONFIDENCE) -> Column:
    """fix, quarantine or alert; exactly one per diagnosis."""
    return (F.when((action == "AUTO_FIX") & (confidence >= F.lit(min_confidence)), F.lit("fix"))
            .when(action == "QUARANTINE", F.lit("quarantine"))
            .otherwise(F.lit("alert")))


def with_batch_counts(parsed: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the batch's failed and total rule counts; 0 of 1 without a summary."""
    counts = summary.select("batch_id", "failed_rules", "total_rules")
    return parsed.join(counts, "batch_id", "left").fillna({"failed_rules": 0, "total_rules": 1})


def apply_guardrails(diagnoses: DataFrame, max_failed_ratio: float = MAX_FAILED_RATIO,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Replace ``recommended_action`` by the guarded action, add ``guardrail_applied``
    and ``route``. Needs severity, recommended_action, confidence_score,
    failed_rules and total_rules."""
    action, message = guarded(F.col("severity"), F.col("recommended_action"),
                              F.col("confidence_score"), F.col("failed_rules"),
                              F.col("total_rules"), max_failed_ratio, min_confidence)
    out = diagnoses.withColumns({"recommended_action": action, "guardrail_applied": message})
    return out.withColumn("route", route(F.col("recommended_action"), F.col("confidence_score"),
                                         min_confidence))
