"""Second runs over changed inputs, and repair plans in unusual but valid forms.

Replies and incidents here are made up for the tests.
"""

from __future__ import annotations

import json
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from batchguard import schemas
from batchguard.functions.columns import decimal_text
from batchguard.operators import diagnosis, incidents, metrics
from batchguard.plans import checks, diagnose
from batchguard.plans.workflow import validate_plans
from batchguard.sources import tables

TABLES = ("raw_orders", "load_batches", "quality_rules", "diagnosis_replies", "past_incidents")


@pytest.fixture
def copied(spark, data_root, tmp_path):
    """A copy of the smallest tables, and a function that changes one of them."""
    def change(name, edit):
        # The old version is read in full before the new one takes its place.
        rows = edit(spark.read.parquet(f"{tmp_path}/{name}.parquet"))
        kept = spark.createDataFrame(rows.collect(), rows.schema)
        kept.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    for name in TABLES:
        spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet")).write.parquet(
            f"{tmp_path}/{name}.parquet")
    return SimpleNamespace(path=str(tmp_path), change=change)


def test_a_batch_that_is_no_longer_checked_leaves_the_curated_zone(spark, copied):
    before = {r[0] for r in checks.write_curated(spark, copied.path).select("batch_id").distinct()
              .collect()}
    gone = min(before)
    copied.change("load_batches", lambda df: df.withColumn(
        "checked_at", F.when(F.col("batch_id") != gone, F.col("checked_at"))))
    after = {r[0] for r in checks.write_curated(spark, copied.path).select("batch_id").distinct()
             .collect()}
    assert gone not in after


def test_later_past_incidents_reach_the_log(spark, copied):
    first = diagnose.record_incidents(spark, copied.path).count()
    copied.change("past_incidents", lambda df: df.unionByName(
        df.limit(1).withColumn("incident_id", F.lit("made-up-later"))))
    log = diagnose.record_incidents(spark, copied.path)
    assert log.count() == first + 1
    assert log.filter("incident_id = 'made-up-later'").count() == 1


@pytest.mark.parametrize(("plan", "valid"), [
    ({"type": "fill_nulls", "column": "order_total", "strategy": "constant", "value": 0}, True),
    ({"type": "fill_nulls", "column": "order_total", "strategy": "constant", "value": "0"}, True),
    ({"type": "fill_nulls", "column": "order_total", "strategy": "constant", "value": True}, False),
    ({"type": "type_cast", "column": "units", "target_type": "int"}, True),
    ({"type": "type_cast", "column": "currency", "target_type": "int"}, False),
])
def test_repair_plans(spark, plan, valid):
    reply = spark.createDataFrame([(1, json.dumps({"fix_instructions": plan}))], "batch_id long, t string")
    plans = reply.select("batch_id", diagnosis.fix_plan(F.col("t")).alias("plan"))
    assert validate_plans(plans, schemas.RAW_ORDERS).first()["valid_plan"] is valid


def test_equal_key_sets_are_one_plan(spark):
    rows = [(i, json.dumps({"fix_instructions": {"type": "deduplicate", "key_columns": keys}}))
            for i, keys in enumerate([["order_id", "customer_id"], ["customer_id", "order_id"]])]
    plans = spark.createDataFrame(rows, "batch_id long, t string").select(
        "batch_id", diagnosis.fix_plan(F.col("t")).alias("plan"))
    assert validate_plans(plans, schemas.RAW_ORDERS).select("p").distinct().count() == 1


def test_a_constant_history_does_not_flag_the_same_value(spark):
    values = spark.createDataFrame([(i, 0.1 if i < 4 else 0.2) for i in range(5)],
                                   "batch_id long, completeness double")
    batches = spark.createDataFrame([(i, "feed", i) for i in range(5)],
                                    "batch_id long, source string, period_start long")
    flags = metrics.metric_anomalies(values, batches, ("completeness",))
    assert {r["batch_id"] for r in flags.filter("flagged").collect()} == {4}


def test_causes_compare_without_any_white_space_at_the_ends(spark, data_root):
    row = tables.read_past_incidents(spark, str(data_root / "sf0.001")).limit(1)
    log = row.withColumn("root_cause", F.lit("late\tfeed\n")).unionByName(
        row.withColumns({"root_cause": F.lit("\tLate\tfeed "), "incident_id": F.lit("other")}))
    assert [r["incidents"] for r in incidents.incident_patterns(log).collect()] == [2]


def test_decimal_text_keeps_all_digits(spark):
    values = [12345678.123456789, 1.234567890123e-9, 5e-324, 0.5, None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(
        decimal_text("v")).collect()]
    assert [None if t is None else float(t) for t in found] == values
    assert not any("E" in t for t in found if t)


def test_model_replies_are_stored_and_used_by_the_next_run(spark, copied):
    asked = spark.sparkContext.accumulator(0)

    # A made-up model client: it answers every prompt with a fixed diagnosis
    # that asks to deduplicate on order_id.
    def fake_model(prompts: pd.Series) -> pd.Series:
        asked.add(len(prompts))
        return pd.Series(['{"root_cause": "Made-up cause", "severity": "low", '
                          '"recommended_action": "auto_fix", "confidence_score": 0.95, '
                          '"fix_instructions": {"type": "deduplicate", "key_columns": ["order_id"]}}']
                         * len(prompts))

    needing = checks.quality_gate(spark, copied.path).filter("needs_diagnosis").count()
    first = sorted(diagnose.diagnose_with_model(spark, copied.path, model=fake_model).collect())
    again = sorted(diagnose.diagnose_with_model(spark, copied.path, model=fake_model).collect())
    assert len(first) == needing == asked.value and first == again
    used = diagnose.diagnose_batches(spark, copied.path).collect()
    assert len(used) == needing
    assert {(r["root_cause"], r["fix_type"]) for r in used} == {("Made-up cause", "deduplicate")}


def test_quarantine_and_alerts_follow_the_latest_replies(spark, copied):
    counts = {r["batch_id"]: r for r in checks.quality_summary(spark, copied.path).collect()}
    needing = sorted(b for b, r in counts.items() if r["failed_rules"] or r["anomalies_detected"])
    # Made-up replies: every other batch is critical, the rest are to be quarantined.
    actions = {b: ("critical", "alert_only") if i % 2 else ("high", "quarantine")
               for i, b in enumerate(needing)}

    def answer(df):
        rows = [(i, b, 1, None, "made-up", json.dumps(
            {"root_cause": f"cause {b}", "severity": severity, "recommended_action": action,
             "confidence_score": 0.9})) for i, (b, (severity, action)) in enumerate(actions.items())]
        return spark.createDataFrame(rows, schemas.DIAGNOSIS_REPLIES)

    copied.change("diagnosis_replies", answer)
    want = {}
    for b, (severity, _) in actions.items():
        many = counts[b]["failed_rules"] > 0.1 * counts[b]["total_rules"]
        critical = severity == "critical"
        want[b] = ("quarantine" if many or not critical else "alert",
                   "critical" if critical else "normal",
                   "Too many rules failed - quarantining data" if many else
                   "Critical issues require human review" if critical else f"cause {b}")
    alerts = diagnose.raise_alerts(spark, copied.path).collect()
    assert {r["batch_id"]: (r["route"], r["channel"], r["reason"]) for r in alerts} == want
    assert len(alerts) == len(want)

    held = [b for b in needing if want[b][0] == "quarantine"]
    manifests = diagnose.quarantine_manifest(spark, copied.path).collect()
    assert {r["batch_id"]: (r["reason"], r["failed_rules"], r["total_rules"]) for r in manifests} == {
        b: (f"cause {b}", counts[b]["failed_rules"], counts[b]["total_rules"]) for b in held}
    rows = diagnose.quarantine_batches(spark, copied.path)
    tags = rows.select("batch_id", "quarantine_reason", "failed_rules").distinct().collect()
    assert all(r[1] == f"cause {r[0]}" and r[2] == counts[r[0]]["failed_rules"] for r in tags)
    raw = tables.read_raw_orders(spark, copied.path).filter(F.col("batch_id").isin(held)).select(
        *schemas.RAW_COLUMNS)
    found = rows.select(*schemas.RAW_COLUMNS)
    assert found.count() == raw.count() > 0
    assert raw.exceptAll(found).isEmpty() and found.exceptAll(raw).isEmpty()
