"""Check jobs: read landed batches, evaluate rulesets, summarise, gate, publish.

``CheckRun`` holds one run's shared work. The per-batch profile (one row per
batch, every rule's aggregates) is computed in one scan and checkpointed to
the shared folder, so outcomes, metrics and summaries all reuse it without
scanning the order rows again. Each public function below is a job that
takes a session and the folder holding the input tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas
from batchguard.functions.joins import cut_lineage, join_small, measured
from batchguard.operators import metrics as M
from batchguard.operators import rules as R
from batchguard.operators import summary as S
from batchguard.session import shared_dir, zone_root
from batchguard.sources import tables, zones
from batchguard.sources.batch_store import BatchStore, content_versions

GATE_COLUMNS = ["batch_id", "context", "total_rules", "passed_rules", "failed_rules",
                "anomalies_detected", "publishable", "needs_diagnosis"]

OUTCOMES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()), T.StructField("rule_kind", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("actual_value", T.DoubleType())])

METRICS_SCHEMA = T.StructType([
    T.StructField("context", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])

SUMMARY_JSON_SCHEMA = schemas.SUMMARY


class CheckRun:
    """Inputs and shared intermediate results of one check run over a dataset."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        shared_dir(spark)

    # ---- inputs -------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_raw_orders(self.spark, self.data_dir)

    @cached_property
    def load_batches(self) -> DataFrame:
        return tables.read_load_batches(self.spark, self.data_dir)

    @cached_property
    def _measured_batches(self) -> tuple[DataFrame, int]:
        return measured(self.load_batches.filter(F.col("checked_at").isNotNull()))

    @property
    def batches(self) -> DataFrame:
        """Checked batches (landed, with a check time), measured once."""
        return self._measured_batches[0]

    @property
    def batch_count(self) -> int:
        return self._measured_batches[1]

    @cached_property
    def rules(self) -> list[R.Rule]:
        return R.load_rules(tables.read_quality_rules(self.spark, self.data_dir))

    zone_prefix = ""

    @cached_property
    def snapshot(self) -> str:
        """Folder name of this run's outputs; names sort by start time."""
        return f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def zone(self, name: str) -> str:
        """This run's folder in a zone.

        Every run writes whole zones anew, so a zone never mixes batches of two
        runs; ``latest`` finds the current one.
        """
        return f"{self.zone_path(name)}/{self.snapshot}"

    def zone_path(self, name: str) -> str:
        return f"{zone_root(self.spark, self.data_dir)}/{self.zone_prefix}{name}"

    def latest(self, name: str) -> str | None:
        """Folder of the newest complete run in a zone, whichever run wrote it."""
        return zones.latest_run(self.spark, self.zone_path(name))

    @property
    def store(self) -> BatchStore:
        """Published order rows, kept over all runs."""
        return BatchStore(self.spark, self.zone_path("orders"))

    # ---- shared results -----------------------------------------------
    @cached_property
    def _profiled(self):
        batches = self.batches
        profile, key_sets = R.batch_profile(self.raw, batches, self.rules)
        return cut_lineage(profile), key_sets

    @property
    def profile(self) -> DataFrame:
        return self._profiled[0]

    @property
    def history(self) -> DataFrame:
        """Row counts of each feed's earlier batches, which volume rules compare with."""
        return R.volume_history(self.profile)

    @cached_property
    def outcomes(self) -> DataFrame:
        out = R.evaluate(self.profile, self.rules, self._profiled[1], history=self.history)
        return cut_lineage(out)

    @cached_property
    def metric_rows(self) -> DataFrame:
        return R.metric_values(self.profile, self.rules)

    @cached_property
    def summary(self) -> DataFrame:
        """Counts, gate flags and context for every checked batch."""
        summary = S.with_gate(S.quality_summary(self.outcomes, self.batches))
        return summary.join(self.batches.select("batch_id", "context"), "batch_id") \
            .select(*GATE_COLUMNS)

    @cached_property
    def summary_records(self) -> DataFrame:
        return S.summary_records(self.outcomes, self.batches)

    def batch_rows(self, which: DataFrame) -> DataFrame:
        """Order rows of the batches listed in ``which`` (a per-batch table)."""
        return join_small(self.raw, which.select("batch_id"), "batch_id", "left_semi",
                          rows=self.batch_count)

    # ---- writes ---------------------------------------------------------
    def write_outcomes(self) -> None:
        """Per-rule outcomes, partitioned by context: a check run covers every
        landed batch of the contexts it reads, so it replaces their partitions
        whole, with one commit per context instead of one per batch."""
        out = self.outcomes.join(self.batches.select("batch_id", "context"), "batch_id")
        zones.write_run(out, self.zone("outcomes"), ["context"], small=True)

    def write_metrics(self) -> None:
        zones.write_run(self.metric_rows, self.zone("metrics"), ["context", "batch_id"],
                                   small=True)

    def write_summary(self) -> None:
        zones.write_run(self.summary_records, self.zone("summary"), ["batch_id"],
                                   fmt="json", options={"ignoreNullFields": "false"}, small=True)

    def write_curated(self, hold_anomalies: bool = False) -> None:
        """Publish the unchanged rows of publishable batches, and of no others.

        Rows of batches that an earlier run published unchanged are not written again.
        """
        zones.refuse_overlap(self.store.path, self.data_dir)
        gate = S.with_gate(self.summary.select("batch_id", "failed_rules", "anomalies_detected"),
                           hold_anomalies)
        publish = gate.filter("publishable").select("batch_id")
        rows = self.batch_rows(publish).select(*schemas.RAW_COLUMNS)
        zone = F.lit("curated").alias("zone")
        self.store.publish("curated_strict" if hold_anomalies else "curated",
                           content_versions(rows).select("batch_id", zone, "version"),
                           rows.select("*", zone), self.snapshot.removeprefix("run="))

    def read_curated(self, hold_anomalies: bool = False) -> DataFrame:
        return self.store.read("curated_strict" if hold_anomalies else "curated").drop("zone")


# ---- jobs -----------------------------------------------------------------

def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with their batch's context, source, period and file name.

    Rows of batches unknown to the batch table are written to the reject
    zone instead.
    """
    run = CheckRun(spark, data_dir)
    facts = run.load_batches.select("batch_id", "context", "source", "period_start")
    facts, n = measured(facts)
    rejected = join_small(run.raw, facts.select("batch_id"), "batch_id", "left_anti", rows=n)
    zones.write_run(rejected, run.zone("rejected"), ["batch_id"])
    rows = join_small(run.raw, facts, "batch_id", "inner", rows=n)
    return rows.withColumn("file_name", F.substring_index("source_file", "/", -1)).select(
        *schemas.RAW_COLUMNS, "context", "source", "period_start", "file_name")


def check_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full check job: outcomes, metric history, summaries and curated rows are
    written (replacing this run's batches); returns counts and gate per batch."""
    run = CheckRun(spark, data_dir)
    run.write_outcomes()
    run.write_metrics()
    run.write_summary()
    run.write_curated()
    return run.summary


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per checked batch and enabled check rule of its context."""
    run = CheckRun(spark, data_dir)
    return run.outcomes.select("batch_id", "rule_id", "rule_name", "rule_kind", "outcome",
                               "actual_value")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per checked batch: total, passed, failed and anomalous rules."""
    run = CheckRun(spark, data_dir)
    return run.summary.select("batch_id", "total_rules", "passed_rules", "failed_rules",
                              "anomalies_detected")


def issue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and anomalous rules of each checked batch, by rule name, with values as text."""
    run = CheckRun(spark, data_dir)
    return S.issue_details(run.outcomes, run.batches)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each checked batch needs a diagnosis (any failure or anomaly) and may be published (no failure)."""
    run = CheckRun(spark, data_dir)
    return run.summary.select("batch_id", "needs_diagnosis", "publishable")


def rule_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed or anomalous rule outcome, for review and for diagnosis requests."""
    run = CheckRun(spark, data_dir)
    return S.rule_issues(run.outcomes).select("batch_id", "rule_id", "rule_name", "outcome",
                                              "actual_value")


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows of batches without failed rules; read the zone back."""
    run = CheckRun(spark, data_dir)
    run.write_curated()
    return run.read_curated()


def curated_hold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stricter publishing: batches without failures and without anomalies."""
    run = CheckRun(spark, data_dir)
    run.write_curated(hold_anomalies=True)
    return run.read_curated(hold_anomalies=True)


def write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one JSON summary per batch and read the records back."""
    run = CheckRun(spark, data_dir)
    run.write_summary()
    back = zones.read_zone(spark, run.zone("summary"), SUMMARY_JSON_SCHEMA, fmt="json")
    return back.join(run.batches.select("batch_id"), "batch_id", "left_semi")


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write analyzer values as a long history table and read it back."""
    run = CheckRun(spark, data_dir)
    run.write_metrics()
    back = zones.read_zone(spark, run.zone("metrics"), METRICS_SCHEMA)
    return back.join(run.batches.select("batch_id"), "batch_id", "left_semi")


# ---- single analyzers ------------------------------------------------------

def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every checked batch: rows, completeness, mean and spread of totals, distinct customers."""
    run = CheckRun(spark, data_dir)
    return M.batch_metrics(run.raw, run.batches)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every checked batch, repeated rows included (0 when empty)."""
    return batch_metrics(spark, data_dir).select("batch_id", "row_count")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows of every checked batch whose total is present."""
    return batch_metrics(spark, data_dir).select("batch_id", "completeness")


def mean_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the present totals of every checked batch."""
    return batch_metrics(spark, data_dir).select("batch_id", "mean_total")


def stddev_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of the present totals of every checked batch."""
    return batch_metrics(spark, data_dir).select("batch_id", "stddev_total")


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct customers of every checked batch."""
    return batch_metrics(spark, data_dir).select("batch_id", "distinct_customers")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of every checked batch from a mergeable sketch (about 1% error)."""
    run = CheckRun(spark, data_dir)
    return M.approx_distinct(run.raw, run.batches)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch metrics more than 3 sample deviations from the same feed's last 10 batches."""
    run = CheckRun(spark, data_dir)
    profile = cut_lineage(M.batch_metrics(run.raw, run.batches))
    return M.metric_anomalies(profile, run.batches)


# ---- single rules with the standard order parameters ----------------------

def _single_rule(spark: SparkSession, data_dir: str, rule: R.Rule, outcome: bool = False) -> DataFrame:
    run = CheckRun(spark, data_dir)
    out = R.evaluate_rules(run.raw, run.batches, [rule])
    if outcome:
        return out.select("batch_id", "outcome", "actual_value")
    return out.select("batch_id", (F.col("outcome") == R.PASSED).alias("passed"), "actual_value")


def _rule(kind: str, columns=(), **params) -> R.Rule:
    return R.Rule(rule_id=1, context=None, rule_name=kind, rule_kind=kind,
                  columns=tuple(columns), **params)


def is_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """No row of the batch lacks an order_id."""
    return _single_rule(spark, data_dir, _rule("is_complete", ["order_id"]))


def is_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """No present order_id occurs in two or more rows of the batch."""
    return _single_rule(spark, data_dir, _rule("is_unique", ["order_id"]))


def is_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """No present (customer_id, order_id) pair occurs in two or more rows."""
    return _single_rule(spark, data_dir, _rule("is_unique", ["customer_id", "order_id"]))


def values_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """No present order_total below 0."""
    return _single_rule(spark, data_dir, _rule("values_at_least", ["order_total"], lower_bound=0.0))


def values_at_most(spark: SparkSession, data_dir: str) -> DataFrame:
    """No present order_total above 1,000,000."""
    return _single_rule(spark, data_dir,
                        _rule("values_at_most", ["order_total"], upper_bound=1_000_000.0))


def compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """More than 95% of rows carry a present total within [0, 1,000,000]."""
    return _single_rule(spark, data_dir, _rule("compliance", ["order_total"], lower_bound=0.0,
                                               upper_bound=1_000_000.0, threshold=0.95))


def units_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """More than 98% of rows send units as a plain integer."""
    return _single_rule(spark, data_dir, _rule("compliance", ["units"], threshold=0.98))


def row_count_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume against the mean of up to 10 earlier batches of the same feed."""
    return _single_rule(spark, data_dir, _rule("row_count_ratio", threshold=0.90), outcome=True)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest order at most 24 hours older than the batch's check time."""
    return _single_rule(spark, data_dir, _rule("freshness", ["order_date"], max_age_hours=24.0,
                                               freshness_mode="latest"))


def freshness_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest order at most 900 hours older than the check time (no late rows)."""
    return _single_rule(spark, data_dir, _rule("freshness", ["order_date"], max_age_hours=900.0,
                                               freshness_mode="all"))


# ---- feed health ------------------------------------------------------------

def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context, feed and rule: how many checked batches broke the rule,
    its issue rate and the period of the latest issue, to rank the feeds that
    need attention."""
    run = CheckRun(spark, data_dir)
    facts = run.batches.select("batch_id", "context", "source", "period_start")
    issue = F.col("outcome").isin(R.FAILED, R.ANOMALY)
    out = run.outcomes.join(facts, "batch_id").groupBy("context", "source", "rule_name").agg(
        F.count(F.lit(1)).alias("batches_checked"),
        F.count_if(F.col("outcome") == R.FAILED).alias("failed_batches"),
        F.count_if(F.col("outcome") == R.ANOMALY).alias("anomaly_batches"),
        F.max(F.when(issue, F.col("period_start"))).alias("last_issue_period"))
    return out.withColumn(
        "issue_rate", (F.col("failed_batches") + F.col("anomaly_batches")) / F.col("batches_checked"))


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published analyzer value with the rolling baseline of the same
    feed's last 10 batches and its z-score, to follow drift between flags."""
    run = CheckRun(spark, data_dir)
    return M.metric_trend(run.metric_rows, run.batches)
