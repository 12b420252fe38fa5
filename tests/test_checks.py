"""Check jobs without expected SQL: round trips and cross-checks between jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from batchguard.operators import rules
from batchguard.plans import checks, diagnose
from batchguard.sources import tables

METRIC_OF_RULE = {"row_count": "row_count", "completeness_order_total": "completeness",
                  "mean_order_total": "mean_total", "stddev_order_total": "stddev_total",
                  "distinct_count_customer_id": "distinct_customers"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return str(data_root / request.param)


def test_metric_history_equals_batch_metrics(spark, data):
    metrics = {r["batch_id"]: r for r in checks.batch_metrics(spark, data).collect()}
    published = checks.publish_metrics(spark, data).collect()
    assert published
    seen = set()
    for r in published:
        want = metrics[r["batch_id"]][METRIC_OF_RULE[r["metric"]]]
        assert (r["value"] is None) == (want is None)
        if want is not None:
            assert r["value"] == pytest.approx(float(want))
        seen.add((r["batch_id"], r["metric"]))
    assert len(seen) == len(published)
    assert {b for b, _ in seen} == set(metrics)


def test_sketch_distinct_within_tolerance(spark, data):
    exact = {r["batch_id"]: r["distinct_customers"] for r in checks.distinct_customers(spark, data).collect()}
    approx = {r["batch_id"]: r["approx_distinct_customers"]
              for r in checks.approx_distinct_customers(spark, data).collect()}
    assert set(exact) == set(approx)
    for b, n in exact.items():
        if n <= 100:
            assert abs(approx[b] - n) <= 2
        else:
            assert abs(approx[b] - n) <= 0.05 * n


def test_summary_round_trip_and_prompts(spark, data):
    summary = {r["batch_id"]: r for r in checks.write_summary(spark, data).collect()}
    counts = {r["batch_id"]: r for r in checks.quality_summary(spark, data).collect()}
    details = {r["batch_id"]: r for r in checks.issue_details(spark, data).collect()}
    assert set(summary) == set(counts) == set(details)
    for b, s in summary.items():
        for k in ("total_rules", "passed_rules", "failed_rules", "anomalies_detected"):
            assert s[k] == counts[b][k]
        assert s["anomaly_details"] is not None
        assert [d.asDict() for d in s["anomaly_details"]] == [d.asDict() for d in details[b]["issues"]]
        assert s["failed_rules"] + s["anomalies_detected"] == len(s["anomaly_details"])
    prompts = diagnose.diagnosis_prompts(spark, data).collect()
    assert {p["batch_id"] for p in prompts} == {b for b, s in counts.items()
                                                if s["failed_rules"] + s["anomalies_detected"] > 0}
    for p in prompts:
        assert p["prompt"].startswith("Analyze data quality issues: ")
        body = json.loads(p["prompt"][len("Analyze data quality issues: "):])
        s = summary[p["batch_id"]]
        assert set(body) == {"total_rules", "passed_rules", "failed_rules", "anomalies_detected",
                             "anomaly_details"}
        assert body["failed_rules"] == s["failed_rules"]
        assert body["anomaly_details"] == [d.asDict() for d in s["anomaly_details"]]


def test_read_raw_orders_attaches_batch_facts(spark, data):
    rows = checks.read_raw_orders(spark, data)
    assert rows.columns[-4:] == ["context", "source", "period_start", "file_name"]
    sample = rows.limit(50).collect()
    for r in sample:
        assert r["source_file"].endswith("/" + r["file_name"]) or r["source_file"] == r["file_name"]


def test_metric_trend_agrees_with_anomaly_baselines(spark, data):
    trend = {(r["batch_id"], METRIC_OF_RULE[r["metric"]]): r for r in checks.metric_trend(spark, data).collect()}
    anomalies = checks.metric_anomalies(spark, data).collect()
    assert len(trend) == len(anomalies)
    for a in anomalies:
        t = trend[(a["batch_id"], a["metric"])]
        for col in ("value", "baseline_mean", "baseline_sd"):
            assert (t[col] is None) == (a[col] is None)
            if a[col] is not None:
                assert t[col] == pytest.approx(a[col])
        if t["z_score"] is not None:
            assert abs(t["z_score"]) * a["baseline_sd"] == pytest.approx(abs(a["value"] - a["baseline_mean"]))


def test_profile_scans_orders_once_for_aggregates_and_once_for_keys(spark, data_root):
    small = str(data_root / "sf0.001")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without adaptive execution the plan shows reused exchanges before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        profile, _ = rules.batch_profile(
            tables.read_raw_orders(spark, small), tables.read_checked_batches(spark, small),
            rules.load_rules(tables.read_quality_rules(spark, small)))
        plan = profile._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("raw_orders.parquet") == 2
