"""Diagnosis, policy and action jobs; each takes a session and the input folder.

Reply jobs (``extract_diagnosis`` ... ``parse_replies``) read the archived
model replies only. Guardrail and route jobs add each reply's batch counts
from the check. ``diagnose_batches`` picks the latest reply of every batch
needing diagnosis; the action jobs then repair (``apply_fixes``,
``remediate_batches``), quarantine, alert and log, and ``check_and_repair``
runs the whole workflow, with a stand-in diagnosis for batches that have no
reply. Jobs that write replace only their own batches' outputs, so reruns
are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard import schemas
from batchguard.functions.joins import cut_lineage
from batchguard.operators import diagnosis as D
from batchguard.operators import incidents as I
from batchguard.operators import policy as P
from batchguard.plans.workflow import DIAGNOSIS_COLUMNS, REMEDIATION_COLUMNS, Workflow
from batchguard.session import shared_dir
from batchguard.sources import tables


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return tables.read_diagnosis_replies(spark, data_dir)


# ---- requests -----------------------------------------------------------------

def diagnosis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request text for every batch needing diagnosis."""
    run = Workflow(spark, data_dir)
    needing = run.summary.filter("needs_diagnosis").select("batch_id")
    return D.diagnosis_prompts(run.summary_records.join(needing, "batch_id", "left_semi"))


def offline_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic stand-in diagnosis from each batch's first broken rule."""
    return Workflow(spark, data_dir).offline


def diagnose_with_model(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Send each batch's prompt to a model client and keep its free-text reply.

    ``model`` is a function from a pandas Series of prompts to a Series of
    replies (a hosted model client in production). It runs inside tasks,
    batch by batch over Arrow. Its replies are stored: the same prompt is not
    sent to it again, and later runs diagnose the batches by them. Without a
    client, the stand-in diagnosis text is the reply, and nothing is stored.
    """
    run = Workflow(spark, data_dir)
    needing = run.summary.filter("needs_diagnosis").select("batch_id")
    prompts = D.diagnosis_prompts(run.summary_records.join(needing, "batch_id", "left_semi"))
    if model is None:
        offline = run.offline.select("batch_id", "reply_text")
        out = prompts.join(offline, "batch_id", "left").withColumn("model_name", F.lit("offline"))
        return cut_lineage(out.select("batch_id", "prompt", "model_name", "reply_text"))

    return run.ask_model(prompts, model).select("batch_id", "prompt", "model_name", "reply_text")


# ---- reply parsing ---------------------------------------------------------------

def extract_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict JSON object of every archived reply, when it has exactly one."""
    return D.extract_diagnosis(_replies(spark, data_dir))


def keyword_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword fallback diagnosis of every archived reply."""
    return D.keyword_diagnosis(_replies(spark, data_dir))


def diagnosis_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis fields of every reply with a JSON object, defaults filled, invalid fields marked."""
    return D.diagnosis_defaults(_replies(spark, data_dir))


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text severity of every JSON reply mapped to critical, high, medium or low."""
    d = D.diagnosis_defaults(_replies(spark, data_dir))
    return d.select("reply_id", "raw_severity", D.normalize_severity(F.col("raw_severity")).alias("severity"))


def normalize_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text action of every JSON reply mapped to AUTO_FIX, QUARANTINE, ROLLBACK or ALERT_ONLY."""
    d = D.diagnosis_defaults(_replies(spark, data_dir))
    return d.select("reply_id", "raw_action",
                    D.normalize_action(F.col("raw_action")).alias("recommended_action"))


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised diagnosis of every archived reply: from its JSON object, else from keywords."""
    return D.parse_replies(_replies(spark, data_dir)).select(
        "reply_id", "batch_id", "attempt", "root_cause", "severity", "recommended_action",
        "confidence_score", "fix_type", "parse_status")


# ---- guardrails and routes ---------------------------------------------------------

def guard_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical diagnoses forced to an alert for human review."""
    d = D.parse_replies(_replies(spark, data_dir))
    action, msg = P.critical_guard(F.col("severity"), F.col("recommended_action"))
    return d.select("reply_id", action.alias("recommended_action"), msg.alias("guardrail_applied"))


def guard_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic fixes with confidence below 0.8 downgraded to alerts."""
    d = D.parse_replies(_replies(spark, data_dir))
    action, msg = P.confidence_guard(F.col("recommended_action"), F.col("confidence_score"))
    return d.select("reply_id", action.alias("recommended_action"), msg.alias("guardrail_applied"))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Workflow(spark, data_dir)
    return P.with_batch_counts(run.parsed_replies, run.summary)


def guard_failure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses of batches where more than a tenth of the rules failed, quarantined."""
    d = _counted(spark, data_dir)
    action, msg = P.failure_ratio_guard(F.col("recommended_action"), F.col("failed_rules"),
                                        F.col("total_rules"))
    return d.select("reply_id", "failed_rules", "total_rules", action.alias("recommended_action"),
                    msg.alias("guardrail_applied"))


def apply_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three guardrails in their fixed precedence over every parsed reply."""
    d = P.apply_guardrails(_counted(spark, data_dir))
    return d.select("reply_id", "batch_id", "severity", "confidence_score", "recommended_action",
                    "guardrail_applied")


def route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """fix, quarantine or alert for every guarded diagnosis."""
    d = P.apply_guardrails(_counted(spark, data_dir))
    return d.select("reply_id", "batch_id", "route")


def diagnose_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reply of each batch needing diagnosis, guarded and routed; the
    diagnosis table of the run is kept in the zone."""
    run = Workflow(spark, data_dir)
    d = run.diagnoses.select(*DIAGNOSIS_COLUMNS)
    d.write.mode("overwrite").parquet(run.zone("diagnoses"))
    return spark.read.parquet(run.zone("diagnoses"))


def replay_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes under a stricter confidence floor (0.9) and looser failure ratio (0.15)."""
    run = Workflow(spark, data_dir)
    old = run.diagnoses.select("batch_id", F.col("route").alias("old_route"))
    new = run.guard(run.chosen_replies, 0.15, 0.9)
    out = new.join(old, "batch_id")
    return out.select("batch_id", "recommended_action", "guardrail_applied", "old_route",
                      F.col("route").alias("new_route"),
                      (F.col("route") != F.col("old_route")).alias("changed"))


# ---- actions -------------------------------------------------------------------------

def apply_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired rows of every fix-routed batch with a valid plan; the plan
    check of every fix-routed batch (valid or not) is written to the zone."""
    run = Workflow(spark, data_dir)
    run.write_plan_report()
    return run.fixed_rows().select(*schemas.RAW_COLUMNS)


def recheck_after_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules evaluated again over each repaired batch."""
    run = Workflow(spark, data_dir)
    fixed = cut_lineage(run.fixed_rows())
    with_rows = fixed.select("batch_id").distinct()
    out = run.recheck(fixed).join(with_rows, "batch_id", "left_semi")
    return out.select("batch_id", "rule_id", "rule_name", "outcome", "actual_value")


def remediate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, write, re-check and report every fix-routed batch."""
    run = Workflow(spark, data_dir)
    run.write_plan_report()
    run.write_remediated()
    remediation = run.remediation
    run.write_alerts(remediation)
    return remediation.select(*REMEDIATION_COLUMNS)


def quarantine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy quarantine-routed batches to the quarantine zone with their tags; read them back."""
    run = Workflow(spark, data_dir)
    run.write_quarantine()
    return run.read_quarantine()


def quarantine_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON manifest per quarantined batch; read the manifests back."""
    run = Workflow(spark, data_dir)
    run.write_quarantine()
    return run.read_manifests()


def raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert per batch that needs a human (alert, quarantine, failed fix)."""
    run = Workflow(spark, data_dir)
    run.write_remediated()
    return run.write_alerts(run.remediation)


def record_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's decisions into the incident log; return the log."""
    run = Workflow(spark, data_dir)
    try:
        run.write_remediated()
        remediation = run.remediation
        run.write_quarantine()
        run.write_alerts(remediation)
        return run.merge_incidents(run.incident_rows(remediation))
    except Exception as error:
        run.log_job_error(error)
        raise


def check_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow over all landed batches; every decision is logged.

    Outputs are written in order (check outputs, remediated, quarantine,
    alerts) and the incidents last; a job error is logged, then raised.
    """
    return Workflow(spark, data_dir, offline_fallback=True).act()


# ---- incident log ------------------------------------------------------------------

def latest_incident_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision of every batch in the incident log (later rows win)."""
    shared_dir(spark)
    return I.latest_per_batch(tables.read_past_incidents(spark, data_dir))


def incident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring causes per context in the incident log, with fix success rates."""
    shared_dir(spark)
    return I.incident_patterns(tables.read_past_incidents(spark, data_dir))
