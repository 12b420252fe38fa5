"""Guardrail, route and repair jobs over a small made-up dataset, against hand-worked results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from batchguard import schemas
from batchguard.plans import checks, diagnose

DAY = datetime(2025, 3, 1)
# Batch: severity, action, confidence and repair of its reply; a tenth of the rules may fail.
REPLIES = {
    1: ("critical", "auto_fix", 0.95, {"type": "fill_nulls", "column": "order_total", "strategy": "median"}),
    2: ("low", "auto_fix", 0.85, {"type": "fill_nulls", "column": "order_total", "strategy": "median"}),
    3: ("low", "auto_fix", 0.5, {"type": "deduplicate"}),
    4: ("low", "fix", 0.95, {"type": "remove_negatives", "column": "order_total", "action": "zero"}),
    5: ("low", "auto_fix", 0.99, {"type": "fill_nulls", "column": "nowhere"}),
    6: ("low", "isolate", 0.9, None)}
TOTALS = [-4.0, None, 7.0, 1.0, 1.0]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("actions"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("raw_orders", [(b, i, i, 1, total, DAY, "1", "EUR", "f") for b in REPLIES
                         for i, total in enumerate(TOTALS)], schemas.RAW_ORDERS)
    write("load_batches", [(b, "c", f"s{b}", DAY, DAY, DAY, None, 1) for b in REPLIES], schemas.LOAD_BATCHES)
    # One rule in ten fails: batches hold negative totals. The volume rule lacks its threshold.
    rules = [(i, "c", f"r{i}", "is_complete", ["order_date"], None, None, None, None, None, True) for i in range(19)]
    rules += [(50, "c", "no_negatives", "values_at_least", ["order_total"], 0.0, None, None, None, None, True),
              (51, "c", "volume", "row_count_ratio", [], None, None, None, None, None, True)]
    write("quality_rules", rules, schemas.QUALITY_RULES)
    write("diagnosis_replies", [
        (b, b, 1, DAY, "m", json.dumps({"root_cause": "x", "severity": s, "recommended_action": a,
                                        "confidence_score": c, "fix_instructions": fix}))
        for b, (s, a, c, fix) in REPLIES.items()], schemas.DIAGNOSIS_REPLIES)
    write("past_incidents", [], schemas.INCIDENTS)
    return folder


def actions(df, column="recommended_action"):
    return {r.reply_id: r[column] for r in df.collect()}


def test_a_volume_rule_without_a_threshold_passes_for_no_batch(spark, data):
    outcomes = {r.outcome for r in checks.evaluate_rules(spark, data).filter("rule_id = 51").collect()}
    assert outcomes == {"Anomaly"}


def test_each_guardrail_changes_only_what_it_guards(spark, data):
    fix, alert, isolate = "AUTO_FIX", "ALERT_ONLY", "QUARANTINE"
    assert actions(diagnose.guard_critical(spark, data)) == {
        1: alert, 2: fix, 3: fix, 4: fix, 5: fix, 6: isolate}
    assert actions(diagnose.guard_confidence(spark, data)) == {
        1: fix, 2: fix, 3: alert, 4: fix, 5: fix, 6: isolate}
    ratio = diagnose.guard_failure_ratio(spark, data)
    assert actions(ratio) == {1: fix, 2: fix, 3: fix, 4: fix, 5: fix, 6: isolate}
    assert {(r.failed_rules, r.total_rules) for r in ratio.collect()} == {(1, 21)}


def test_routes_and_their_replay_with_another_policy(spark, data):
    routes = {1: "alert", 2: "fix", 3: "alert", 4: "fix", 5: "fix", 6: "quarantine"}
    assert actions(diagnose.route_batches(spark, data), "route") == routes
    replay = {r.batch_id: (r.old_route, r.new_route, r.changed)
              for r in diagnose.replay_guardrails(spark, data).collect()}
    assert replay == {b: (route, "alert" if b == 2 else route, b == 2) for b, route in routes.items()}


def test_fixes_change_the_batches_with_valid_plans_and_are_checked_again(spark, data):
    fixed = Counter((r.batch_id, r.ingest_seq, r.order_total) for r in diagnose.apply_fixes(spark, data).collect())
    want = [(2, i, 1.0 if total is None else total) for i, total in enumerate(TOTALS)]
    want += [(4, i, 0.0 if total == -4.0 else total) for i, total in enumerate(TOTALS)]
    assert fixed == Counter(want)
    again = {(r.batch_id, r.rule_id): (r.outcome, r.actual_value)
             for r in diagnose.recheck_after_fix(spark, data).collect()}
    assert len(again) == 2 * 21 and again[2, 50] == ("Failed", -4.0) and again[4, 50] == ("Passed", 0.0)
    report = {r.batch_id: (r.valid_plan, r.recheck_failed_rules, r.success)
              for r in diagnose.remediate_batches(spark, data).collect()}
    assert report == {2: (True, 1, False), 4: (True, 0, True), 5: (False, None, False)}
