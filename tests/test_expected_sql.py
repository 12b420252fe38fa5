"""Jobs against DuckDB expected SQL over the same tables."""

from __future__ import annotations

import pytest

from batchguard.plans import checks, diagnose, expected_sql, repair

from .helpers import assert_same, duck

JOBS = {
    "evaluate_rules": checks.evaluate_rules, "check_batches": checks.check_batches,
    "quality_summary": checks.quality_summary, "quality_gate": checks.quality_gate,
    "rule_issues": checks.rule_issues, "write_curated": checks.write_curated,
    "curated_hold_anomalies": checks.curated_hold_anomalies,
    "batch_metrics": checks.batch_metrics, "row_count": checks.row_count,
    "completeness": checks.completeness, "mean_total": checks.mean_total,
    "stddev_total": checks.stddev_total, "distinct_customers": checks.distinct_customers,
    "metric_anomalies": checks.metric_anomalies, "is_complete": checks.is_complete,
    "is_unique": checks.is_unique, "is_unique_composite": checks.is_unique_composite,
    "values_at_least": checks.values_at_least, "values_at_most": checks.values_at_most,
    "compliance": checks.compliance, "units_compliance": checks.units_compliance,
    "row_count_ratio": checks.row_count_ratio, "freshness": checks.freshness,
    "freshness_all": checks.freshness_all,
    "fill_nulls_mean": repair.fill_nulls_mean, "fill_nulls_median_exact": repair.fill_nulls_median_exact,
    "fill_nulls_mode": repair.fill_nulls_mode, "fill_nulls_constant": repair.fill_nulls_constant,
    "negatives_remove": repair.negatives_remove, "negatives_absolute": repair.negatives_absolute,
    "negatives_zero": repair.negatives_zero, "deduplicate_rows": repair.deduplicate_rows,
    "deduplicate_first": repair.deduplicate_first, "deduplicate_last": repair.deduplicate_last,
    "outliers_iqr_exact": repair.outliers_iqr_exact, "outliers_zscore": repair.outliers_zscore,
    "type_cast_units": repair.type_cast_units, "keyword_diagnosis": diagnose.keyword_diagnosis,
    "latest_incident_per_batch": diagnose.latest_incident_per_batch,
    "incident_patterns": diagnose.incident_patterns, "feed_scorecard": checks.feed_scorecard,
}

SQL = expected_sql()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, dataset, name):
    data_dir = data_root / dataset
    expected = duck(data_dir).execute(SQL[name]).df()
    assert_same(JOBS[name](spark, str(data_dir)), expected)
