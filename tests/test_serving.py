"""Served orders, repair reports, statuses and deliveries over several runs."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from batchguard import schemas
from batchguard.plans import deliveries, diagnose, serve
from batchguard.plans.deliveries import DeliveryCheck, check_deliveries
from batchguard.plans.workflow import ALERT_SCHEMA, Workflow
from batchguard.sources import tables, zones
from batchguard.sources.batch_store import BatchStore, content_versions

TABLES = ("raw_orders", "load_batches", "quality_rules", "diagnosis_replies", "past_incidents")


@pytest.fixture
def own_copy(data_root, tmp_path):
    """The smallest tables in a folder that the test may change."""
    for name in TABLES:
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def replace(spark, folder, name, change):
    """Put a changed version of a table into the test's own folder."""
    pdf = change(spark.read.parquet(f"{folder}/{name}.parquet")).toArrow()
    import pyarrow.parquet as pq
    pq.write_table(pdf, f"{folder}/{name}.parquet")


def counted(df):
    return Counter(tuple(repr(v) for v in r) for r in df.collect())


def expected_served(spark, data_dir):
    """Served rows from the decisions and the repaired rows themselves."""
    run = Workflow(spark, data_dir, offline_fallback=True)
    decisions = run.act()
    fixed = decisions.filter("route = 'fix' AND outcome = 'SUCCESS'")
    landed = decisions.filter("published AND route <> 'quarantine'").join(fixed, "batch_id", "left_anti")
    raw = run.raw.select(*schemas.RAW_COLUMNS).join(landed, "batch_id", "left_semi")
    return counted(raw.withColumn("zone", F.lit("curated")).unionByName(
        serve.repaired_rows(run).join(fixed, "batch_id", "left_semi")
        .withColumn("zone", F.lit("remediated"))))


def test_store_shares_rows_between_tables_and_ignores_broken_runs(spark, tmp_path):
    rows = spark.createDataFrame([(b, i, 1, 1, 1.0, datetime(2025, 1, 1), "1", None, "f")
                                  for b in (1, 2) for i in (1, 1, 2)], schemas.RAW_ORDERS)
    zone = F.lit("curated").alias("zone")
    store = BatchStore(spark, f"{tmp_path}/store")
    assert store.read("a").count() == 0
    wanted = content_versions(rows).select("batch_id", zone, "version")
    store.publish("a", wanted, rows.select("*", zone), "1")
    store.publish("b", wanted.filter("batch_id = 2"), rows.select("*", zone), "2")
    assert zones.folders(spark, f"{tmp_path}/store/rows") == ["run=1-a"]
    # A run that broke off left rows and no list.
    rows.select("*", zone).write.partitionBy("zone", "batch_id").parquet(f"{tmp_path}/store/rows/run=3-a")
    assert store.read("a").count() == 6 and store.read("b").count() == 3
    store.publish("a", wanted.filter("batch_id > 2"), rows.select("*", zone), "4")
    assert store.read("a").count() == 0 and store.read("b").count() == 3


def test_content_version_sees_moved_values_and_repeats_but_no_order(spark):
    schema = "batch_id long, a long, b long"
    versions = {r.batch_id: r.version for r in content_versions(spark.createDataFrame(
        [(1, 5, None), (1, 6, 7), (2, 6, 7), (2, 5, None), (3, None, 5), (3, 6, 7),
         (4, 5, None), (4, 6, 7), (4, 6, 7)], schema)).collect()}
    assert versions[1] == versions[2] and len(set(versions.values())) == 3


def test_latest_run_is_the_newest_complete_one(spark, tmp_path):
    zone, rows = f"{tmp_path}/zone", spark.createDataFrame([(1, 2)], "batch_id long, v long")
    assert zones.latest_run(spark, zone) is None
    zones.write_run(rows, f"{zone}/run=1", ["batch_id"])
    zones.write_run(rows.filter("v > 2"), f"{zone}/run=2", ["batch_id"])
    rows.write.parquet(f"{zone}/run=3")
    (tmp_path / "zone" / "run=3" / "_SUCCESS").unlink()
    assert zones.latest_run(spark, zone) == f"{zone}/run=2"
    assert zones.read_zone(spark, f"{zone}/run=2", rows.schema).count() == 0


def test_alerts_stay_whole_after_a_repair_run_and_a_job_error(spark, own_copy):
    diagnose.raise_alerts(spark, own_copy)
    run = Workflow(spark, own_copy)
    alerts = counted(zones.read_zone(spark, run.latest("alerts"), ALERT_SCHEMA))
    diagnose.remediate_batches(spark, own_copy)
    run.log_job_error(RuntimeError("made-up failure for the test"))
    assert counted(zones.read_zone(spark, run.latest("alerts"), ALERT_SCHEMA)) == alerts
    assert sum(alerts.values()) > 0


def test_changed_values_count_repeated_rows(spark):
    schema = "batch_id long, order_total double, note string"
    before = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, 5.0, "a"), (2, -3.0, "a"), (2, 3.0, "a"),
                                    (3, 1.0, "a"), (3, 1.0, "a"), (4, float("nan"), "a"), (4, 2.0, "b")], schema)
    after = spark.createDataFrame([(1, 5.0, "a"), (1, 5.0, "a"), (1, 5.0, "a"), (2, 3.0, "a"), (2, 3.0, "a"),
                                   (3, 1.0, "a"), (4, 2.0, "a"), (4, 2.0, "b")], schema)
    plans = spark.createDataFrame([(b, ("order_total",)) for b in (1, 2, 3, 4)] + [(5, None)],
                                  "batch_id long, p struct<column: string>")
    got = {r.batch_id: r.changed for r in serve.changed_values(before, after, plans).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 1}


def test_broken_deliveries_fail_alone(spark, own_copy, tmp_path):
    raw = tables.read_raw_orders(spark, own_copy)
    ids = [r[0] for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    landing = f"{tmp_path}/landing"
    lacking, mistyped = ids[3], ids[5]
    raw.filter(~F.col("batch_id").isin(lacking, mistyped)).write.partitionBy("batch_id").parquet(landing)
    raw.filter(F.col("batch_id") == lacking).drop("order_total").write.mode("append") \
        .partitionBy("batch_id").parquet(landing)
    raw.filter(F.col("batch_id") == mistyped).withColumn("units", F.lit(1)).write.mode("append") \
        .partitionBy("batch_id").parquet(landing)
    got = {r.batch_id: r for r in check_deliveries(spark, own_copy, landing).collect()}
    want = {r.batch_id: r for r in Workflow(spark, own_copy).summary.collect()}
    assert set(got) == set(want) and {b for b in got if got[b].job_failed} == {lacking, mistyped}
    assert "order_total" in got[lacking].reason and "units" in got[mistyped].reason
    for b in want:
        if not got[b].job_failed:
            assert (got[b].reason, got[b].failed_rules, got[b].anomalies_detected, got[b].publishable) == (
                None, want[b].failed_rules, want[b].anomalies_detected, want[b].publishable)
    check_deliveries(spark, own_copy, landing)
    run = DeliveryCheck(spark, own_copy, landing)
    assert run.alerts_written().count() == run.logged_incidents().count() == 2
    published = {r[0] for r in run.read_curated().select("batch_id").distinct().collect()}
    assert published == {b for b in want if want[b].publishable and b in ids} - {lacking, mistyped}


@pytest.mark.parametrize("largest", [deliveries.LAYOUT_BYTES, 0])
def test_schemas_are_read_once_per_layout(spark, own_copy, tmp_path, monkeypatch, largest):
    landing = f"{tmp_path}/landing"
    raw = tables.read_raw_orders(spark, own_copy).filter("batch_id IS NOT NULL")
    ids = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    sound, lacking = raw.filter(F.col("batch_id") != ids[0]), raw.filter(F.col("batch_id") == ids[0])
    sound.coalesce(1).write.partitionBy("batch_id").parquet(landing)
    lacking.drop("units").coalesce(1).write.mode("append").partitionBy("batch_id").parquet(landing)
    read, check = [], tables.check_declared
    monkeypatch.setattr(deliveries, "LAYOUT_BYTES", largest)
    monkeypatch.setattr(tables, "check_declared", lambda *args: (read.append(args), check(*args)))
    wrong = DeliveryCheck(spark, own_copy, landing).wrong_schemas.collect()
    assert [(r.batch_id, r.reason) for r in wrong] == [(ids[0], "broken delivery: missing column units")]
    assert len(read) == (2 if largest else len(ids))
