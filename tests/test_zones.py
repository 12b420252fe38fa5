"""Writes that must hold across reruns and failures."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from batchguard.plans import checks
from batchguard.plans.checks import CheckRun
from batchguard.plans.workflow import ALERT_SCHEMA, Workflow
from batchguard.session import zone_root
from batchguard.sources import tables, zones


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_mistyped_input_fails_before_any_write(spark, small):
    bad = tempfile.mkdtemp(prefix="bad-input-")
    for name in ("load_batches", "quality_rules"):
        shutil.copy(f"{small}/{name}.parquet", f"{bad}/{name}.parquet")
    raw = spark.read.parquet(f"{small}/raw_orders.parquet")
    raw.withColumn("order_total", F.col("order_total").cast("string")) \
        .write.parquet(f"{bad}/raw_orders.parquet")
    with pytest.raises(tables.SchemaMismatch):
        checks.read_raw_orders(spark, bad)
    with pytest.raises(tables.SchemaMismatch):
        checks.check_batches(spark, bad)
    assert not zones.exists(spark, zone_root(spark, bad))


def test_batch_that_lost_publishing_is_emptied(spark, small):
    run = CheckRun(spark, small)
    run.write_curated()
    published = run.summary.filter("publishable").select("batch_id").orderBy("batch_id").first()[0]
    before = run.read_curated().filter(F.col("batch_id") == published).count()
    assert before > 0
    rerun = CheckRun(spark, small)
    flipped = rerun.summary.withColumn(
        "failed_rules", F.when(F.col("batch_id") == published, F.lit(1)).otherwise(F.col("failed_rules")))
    rerun.__dict__["summary"] = flipped
    rerun.write_curated()
    assert rerun.read_curated().filter(F.col("batch_id") == published).count() == 0
    again = CheckRun(spark, small)
    again.write_curated()
    assert again.read_curated().filter(F.col("batch_id") == published).count() == before


def test_job_error_is_logged_once(spark, small):
    previous = spark.conf.get("batchguard.zones", None)
    spark.conf.set("batchguard.zones", tempfile.mkdtemp(prefix="error-log-zones-"))
    try:
        run = Workflow(spark, small, run_id="run-error-test", offline_fallback=True)
        run.log_job_error(RuntimeError("made-up failure for the test"))
        run.log_job_error(RuntimeError("made-up failure for the test"))
        run.log_job_error(RuntimeError("another made-up failure " + "x" * 2000))
        log = tables.read_past_incidents(spark, small).unionByName(
            spark.read.parquet(run.incident_log))
        errors = log.filter(F.col("root_cause").startswith("Job error"))
        assert errors.count() == 2
        assert errors.agg(F.max(F.length("root_cause"))).first()[0] > 2000
        assert errors.first()["outcome"] == "FAILED"
        alert = zones.read_zone(spark, run.zone("job_alerts"), ALERT_SCHEMA).first()
        assert alert["batch_id"] is None and alert["channel"] == "critical"
        assert alert["reason"].startswith("Job error: RuntimeError: another made-up failure")
        assert log.count() == tables.read_past_incidents(spark, small).count() + 2
    finally:
        if previous is None:
            spark.conf.unset("batchguard.zones")
        else:
            spark.conf.set("batchguard.zones", previous)


@pytest.mark.parametrize("write", [zones.write_run, zones.overwrite_partitions])
def test_many_small_partitions_are_written_by_several_tasks(spark, tmp_path, write):
    table = spark.range(40).withColumnRenamed("id", "batch_id").withColumn("v", F.lit(1))
    write(table, f"{tmp_path}/zone", ["batch_id"], small=True)
    files = [f.name for f in tmp_path.glob("zone/batch_id=*/*.parquet")]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 2


def test_folders_of_many_batches_are_listed_in_few_tasks(spark, tmp_path):
    table = spark.range(80).withColumnRenamed("id", "batch_id").withColumn("v", F.lit(1))
    zones.write_run(table, f"{tmp_path}/zone", ["batch_id"], small=True)
    before = spark.conf.get(zones.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "open a zone")
    back = zones.read_zone(spark, f"{tmp_path}/zone", table.schema)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 16
    assert spark.conf.get(zones.LISTING_TASKS) == before
    assert back.count() == 80
