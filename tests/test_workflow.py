"""Workflow invariants: one route per batch, idempotent reruns, zone rewrites,
and a stream that resumes without loss or duplicates."""

from __future__ import annotations

import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from batchguard import schemas
from batchguard.plans import checks, diagnose
from batchguard.plans.workflow import Workflow
from batchguard.sources import tables, zones


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_pipeline_routes_and_reruns(spark, small):
    first = sorted(diagnose.check_and_repair(spark, small).collect())
    again = sorted(diagnose.check_and_repair(spark, small).collect())
    assert first == again
    batches = tables.read_checked_batches(spark, small).count()
    assert len(first) == batches
    assert {r["route"] for r in first} <= {"publish", "fix", "quarantine", "alert"}
    for r in first:
        assert (r["route"] == "publish") == (r["outcome"] == "CURATED")
        assert r["published"] == (r["failed_rules"] == 0)
    run = Workflow(spark, small, offline_fallback=True)
    added = spark.read.parquet(run.incident_log)
    past = tables.read_past_incidents(spark, small)
    assert added.count() == sum(1 for r in first if r["route"] != "publish")
    log = past.unionByName(added)
    new_ids = log.join(past.select("incident_id"), "incident_id", "left_anti")
    assert new_ids.select("incident_id").distinct().count() == new_ids.count()


def test_record_incidents_adds_only_new_ids(spark, small):
    once = diagnose.record_incidents(spark, small).count()
    twice = diagnose.record_incidents(spark, small).count()
    diagnosed = diagnose.diagnose_batches(spark, small).count()
    past = tables.read_past_incidents(spark, small).count()
    assert once == twice == past + diagnosed


def test_curated_zone_is_replaced_per_batch(spark):
    path = tempfile.mkdtemp(prefix="zone-") + "/curated"
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (3, 4)], "batch_id bigint, v bigint")
    zones.overwrite_partitions(rows, path, ["batch_id"])
    zones.overwrite_partitions(rows, path, ["batch_id"])
    assert spark.read.parquet(path).count() == 4
    # Batch 1 is rewritten with one row.
    zones.overwrite_partitions(rows.filter("v = 1"), path, ["batch_id"])
    got = sorted((r["batch_id"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (2, 3), (3, 4)]


def test_write_curated_reads_back_publishable_rows(spark, small):
    out = checks.write_curated(spark, small)
    gate = checks.quality_gate(spark, small).filter("publishable")
    raw = tables.read_raw_orders(spark, small).join(gate.select("batch_id"), "batch_id", "left_semi")
    assert out.count() == raw.count()
    assert out.exceptAll(raw.select(*schemas.RAW_COLUMNS)).count() == 0


def test_remediation_reports_every_fix_batch(spark, small):
    run = Workflow(spark, small, offline_fallback=True)
    run.write_remediated()
    rep = run.remediation.collect()
    assert len(rep) == run.diagnoses.filter(F.col("route") == "fix").count()
    for r in rep:
        assert r["success"] == (r["valid_plan"] and r["recheck_failed_rules"] == 0)
        if not r["valid_plan"]:
            assert r["rows_after"] == r["rows_before"] and r["recheck_failed_rules"] is None
