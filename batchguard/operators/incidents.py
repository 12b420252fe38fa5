"""Reading the incident log: current decision per batch, recurring causes.

The log is written at least once, so a decision can appear twice, and a
retried decision is logged again under the same id with a later time. Both
reductions below are plain aggregations (max of a struct), so they shuffle
pre-aggregated rows only and never sort a whole batch's history in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard import schemas

LOG_COLUMNS = schemas.INCIDENTS.fieldNames()


def trimmed(column: str) -> F.Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def latest_per_batch(log: DataFrame) -> DataFrame:
    """The current row of each batch (latest time, then largest id) and its row count."""
    latest = F.max(F.struct("logged_at", "incident_id", *[c for c in LOG_COLUMNS
                                                            if c not in ("logged_at", "incident_id")]))
    out = log.groupBy("batch_id").agg(latest.alias("_r"), F.count(F.lit(1)).alias("log_rows"))
    cols = [F.col(f"_r.{c}").alias(c) for c in LOG_COLUMNS if c != "batch_id"]
    out = out.select("batch_id", *cols, "log_rows")
    return out.select("batch_id", "incident_id", "logged_at", "context", "source", "outcome",
                      F.upper(trimmed("outcome")).alias("status"), "route", "root_cause", "severity",
                      "fix_type", "rows_before", "rows_after", "log_rows")


def latest_per_incident(log: DataFrame) -> DataFrame:
    """One row per incident id: the one logged last."""
    latest = F.max(F.struct("logged_at", *[c for c in LOG_COLUMNS if c not in ("logged_at", "incident_id")]))
    out = log.groupBy("incident_id").agg(latest.alias("_r"))
    return out.select("incident_id", *[F.col(f"_r.{c}").alias(c) for c in LOG_COLUMNS if c != "incident_id"])


def incident_patterns(log: DataFrame) -> DataFrame:
    """Recurring causes per context: counts, first and last seen, fix success rate.

    Causes compare trimmed and lower-cased.
    """
    incidents = latest_per_incident(log).withColumn("cause", F.lower(trimmed("root_cause")))
    is_fix = F.col("route") == "fix"
    out = incidents.groupBy("context", "cause").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("logged_at").alias("first_seen"), F.max("logged_at").alias("last_seen"),
        F.count_if(is_fix).alias("fix_attempts"),
        F.count_if(is_fix & (F.upper(F.col("outcome")) == "SUCCESS")).alias("fix_successes"))
    return out.withColumn("fix_success_rate",
                          F.when(F.col("fix_attempts") > 0, F.col("fix_successes") / F.col("fix_attempts")))


def advise(diagnoses: DataFrame, log: DataFrame) -> DataFrame:
    """How earlier incidents with the cause of each diagnosis ended.

    Causes compare trimmed and lower-cased, over all contexts. ``best_fix`` is the
    repair that succeeded most often; on a tie the one tried less often, then the
    alphabetically first. The log is reduced to one row per cause before the join.
    """
    incidents = latest_per_incident(log).withColumn("cause", F.lower(trimmed("root_cause")))
    is_fix = F.coalesce(F.col("route") == "fix", F.lit(False))
    worked = is_fix & F.coalesce(F.upper(F.col("outcome")) == "SUCCESS", F.lit(False))
    per_fix = incidents.groupBy("cause", "fix_type").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(is_fix).alias("attempts"),
        F.count_if(worked).alias("successes"))
    best = F.when(F.col("fix_type").isNotNull() & (F.col("successes") > 0), F.struct(
        (-F.col("successes")).alias("successes"), "attempts", "fix_type"))
    record = per_fix.groupBy("cause").agg(
        F.sum("incidents").alias("incidents"), F.sum("attempts").alias("fix_attempts"),
        F.sum("successes").alias("fix_successes"), F.min(best)["fix_type"].alias("best_fix"))
    asked = diagnoses.select("batch_id", F.lower(trimmed("root_cause")).alias("cause"),
                             F.col("fix_type").alias("planned_fix"))
    return asked.join(record, "cause", "left").fillna(
        0, subset=["incidents", "fix_attempts", "fix_successes"]).select(
        "batch_id", "cause", "planned_fix", "incidents", "fix_attempts", "fix_successes", "best_fix")
