"""Properties of the repairs on real rows: batch independence, partitioning
independence and idempotence."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.operators import repairs as RP
from batchguard.sources import tables

REPAIRS = {
    "fill_mean": lambda df: RP.fill_nulls(df, "order_total", "mean"),
    "fill_median": lambda df: RP.fill_nulls(df, "order_total", "median"),
    "fill_mode": lambda df: RP.fill_nulls(df, "order_total", "mode"),
    "negatives_remove": lambda df: RP.fix_negatives(df, "order_total", "remove"),
    "negatives_zero": lambda df: RP.fix_negatives(df, "order_total", "zero"),
    "dedup_last": lambda df: RP.deduplicate(df, ["order_id"], keep="last"),
    "dedup_rows": lambda df: RP.deduplicate(df, None),
    "iqr": lambda df: RP.filter_outliers(df, "order_total", "iqr", 1.5),
    "zscore": lambda df: RP.filter_outliers(df, "order_total", "zscore", 3.0),
}
IDEMPOTENT = ["fill_mean", "fill_median", "fill_mode", "negatives_remove", "negatives_zero",
              "dedup_last", "dedup_rows"]


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return tables.read_raw_orders(spark, str(data_root / "sf0.001")).cache()


def _cell(v):
    # Float sums depend on the order rows are added in; compare 12 digits.
    if isinstance(v, float):
        return "nan" if v != v else float(f"{v:.12g}")
    return v


def rows(df: DataFrame):
    return sorted(tuple(_cell(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(REPAIRS))
def test_together_equals_each_alone(raw, name):
    ids = [r["batch_id"] for r in raw.select("batch_id").distinct().orderBy("batch_id").limit(3).collect()]
    some = raw.filter(F.col("batch_id").isin(ids))
    alone = reduce(DataFrame.unionByName,
                   [REPAIRS[name](some.filter(F.col("batch_id") == b)) for b in ids])
    assert rows(REPAIRS[name](some)) == rows(alone)


@pytest.mark.parametrize("name", sorted(REPAIRS))
def test_partitioning_does_not_matter(raw, name):
    assert rows(REPAIRS[name](raw)) == rows(REPAIRS[name](raw.repartition(7, "ingest_seq")))


@pytest.mark.parametrize("name", IDEMPOTENT)
def test_idempotent(raw, name):
    once = REPAIRS[name](raw).cache()
    assert rows(REPAIRS[name](once)) == rows(once)
