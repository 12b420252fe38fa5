"""Repair plans read from replies: validation and the repair each one runs.

The plan texts below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchguard import schemas
from batchguard.operators import diagnosis as D
from batchguard.plans.workflow import repair_for, validate_plans

PLANS = {
    '{"fix_instructions": {"type": "fill_nulls", "column": "order_total"}}': (True, "mean"),
    '{"fix_instructions": {"type": "fill_nulls", "column": "order_total", "strategy": "mode"}}': (True, "mode"),
    '{"fix_instructions": {"type": "fill_nulls", "column": "order_total", "strategy": "constant"}}': (False, None),
    '{"fix_instructions": {"type": "fill_nulls", "column": "order_total", "strategy": "constant", "value": "0"}}': (True, "constant"),
    '{"fix_instructions": {"type": "fill_nulls", "column": "amount", "strategy": "mean"}}': (False, None),
    '{"fix_instructions": {"type": "fill_nulls", "column": "units"}}': (False, None),
    '{"fix_instructions": {"type": "fill_nulls", "column": "order_total", "strategy": "max"}}': (False, None),
    '{"fix_instructions": {"type": "remove_negatives", "column": "order_total"}}': (True, "remove"),
    '{"fix_instructions": {"type": "remove_negatives", "column": "order_total", "action": "flip"}}': (False, None),
    '{"fix_instructions": {"type": "filter_outliers", "column": "order_total", "method": "zscore"}}': (True, 3.0),
    '{"fix_instructions": {"type": "filter_outliers", "column": "order_total"}}': (True, 1.5),
    '{"fix_instructions": {"type": "filter_outliers", "column": "order_total", "threshold": "x"}}': (False, None),
    '{"fix_instructions": {"type": "deduplicate", "key_columns": ["order_id"], "keep": "last"}}': (True, "last"),
    '{"fix_instructions": {"type": "deduplicate", "key_columns": []}}': (True, "first"),
    '{"fix_instructions": {"type": "deduplicate", "key_columns": ["order_no"]}}': (False, None),
    '{"fix_instructions": {"type": "type_cast", "column": "units", "target_type": "int"}}': (True, None),
    '{"fix_instructions": {"type": "type_cast", "column": "order_total", "target_type": "int"}}': (False, None),
    '{"fix_instructions": {"type": "rebuild_partition", "column": "order_total"}}': (False, None),
    '{"fix_instructions": {"type": "quarantine"}}': (False, None),
    '{"fix_instructions": "deduplicate"}': (False, None),
    '{"root_cause": "no plan"}': (False, None),
}


def test_plan_validation(spark):
    rows = [(i, t) for i, t in enumerate(PLANS)]
    df = spark.createDataFrame(rows, "batch_id bigint, json_text string") \
        .select("batch_id", "json_text", D.fix_plan(F.col("json_text")).alias("plan"))
    got = {r["batch_id"]: r for r in validate_plans(df, schemas.RAW_ORDERS).collect()}
    for i, (text, (valid, option)) in enumerate(PLANS.items()):
        r = got[i]
        assert r["valid_plan"] == valid, text
        if not valid:
            assert r["p"] is None
            continue
        p = r["p"]
        if p["type"] == "fill_nulls":
            assert p["strategy"] == option
        elif p["type"] == "remove_negatives":
            assert p["action"] == option
        elif p["type"] == "filter_outliers":
            assert r["p_threshold"] == pytest.approx(option)
        elif p["type"] == "deduplicate":
            assert p["keep"] == option and list(p["order_by"]) == ["ingest_seq"]


def test_each_shape_repairs_only_its_column(spark):
    rows = spark.createDataFrame(
        [(1, 1, 10, 5, None, None, "1", "EUR", "f"), (1, 2, 10, 5, -3.0, None, "x", "EUR", "f"),
         (1, 3, 11, 5, 4.0, None, "2", "EUR", "f")], schemas.RAW_ORDERS)
    plans = spark.createDataFrame(
        [(1, '{"fix_instructions": {"type": "deduplicate", "key_columns": ["order_id"], "keep": "last"}}')],
        "batch_id bigint, json_text string").select("batch_id", D.fix_plan(F.col("json_text")).alias("plan"))
    shape = validate_plans(plans, schemas.RAW_ORDERS).collect()[0]["p"]
    rows = rows.withColumns({"_threshold": F.lit(None).cast("double"), "_value": F.lit(None).cast("double")})
    out = sorted(r["ingest_seq"] for r in repair_for(rows, shape).collect())
    assert out == [2, 3]


def test_per_batch_thresholds_share_one_branch(spark):
    rows = spark.createDataFrame(
        [(b, i, i, 5, float(v), None, "1", "EUR", "f") for b in (1, 2)
         for i, v in enumerate([10, 11, 12, 13, 14, 15, 16, 17, 18, 60])], schemas.RAW_ORDERS)
    plans = spark.createDataFrame(
        [(1, '{"fix_instructions": {"type": "filter_outliers", "column": "order_total", "method": "zscore", "threshold": 1}}'),
         (2, '{"fix_instructions": {"type": "filter_outliers", "column": "order_total", "method": "zscore", "threshold": 3}}')],
        "batch_id bigint, json_text string").select("batch_id", D.fix_plan(F.col("json_text")).alias("plan"))
    checked = validate_plans(plans, schemas.RAW_ORDERS)
    assert checked.select("p").distinct().count() == 1
    params = checked.select("batch_id", F.col("p_threshold").alias("_threshold"),
                            F.col("p_value").alias("_value"))
    shape = checked.first()["p"]
    kept = repair_for(rows.join(params, "batch_id"), shape).groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in kept} == {1: 9, 2: 10}
