"""Results on a skewed batch set built by the test: one batch holds a third
of all rows, one customer appears in every batch, and totals include NULL,
NaN, negatives and repeated rows. Spark results equal a pandas brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from batchguard import schemas
from batchguard.operators import metrics as M
from batchguard.operators import repairs as RP


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = []
    seq = 0
    for batch, n in [(1, 3000), (2, 700), (3, 700), (4, 700), (5, 700), (6, 1200), (7, 2)]:
        for _ in range(n):
            seq += 1
            total = rng.choice([None, float("nan"), -5.0, rng.uniform(0, 500), rng.uniform(0, 500),
                                float(rng.randint(0, 20))])
            customer = 999 if rng.random() < 0.3 else rng.randint(1, 400)
            order = rng.randint(1, n // 2 + 1) if rng.random() < 0.9 else None
            row = (batch, seq, order, customer, total, None, "1", "EUR", f"f{batch}")
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
    return rows, spark.createDataFrame(rows, schemas.RAW_ORDERS).repartition(5)


def _present(v):
    return v is not None and not math.isnan(v)


def test_profile_under_skew(spark, skewed):
    rows, df = skewed
    batches = spark.createDataFrame([(b,) for b in range(1, 8)], "batch_id bigint")
    got = {r["batch_id"]: r for r in M.batch_metrics(df, batches).collect()}
    pdf = pd.DataFrame(rows, columns=schemas.RAW_COLUMNS)
    for b, g in pdf.groupby("batch_id"):
        vals = [v for v in g["order_total"] if _present(v)]
        r = got[b]
        assert r["row_count"] == len(g)
        assert r["distinct_customers"] == g["customer_id"].nunique()
        assert r["mean_total"] == pytest.approx(sum(vals) / len(vals))


def test_exact_median_fill_under_skew(skewed):
    rows, df = skewed
    got = {r["ingest_seq"]: r["order_total"] for r in RP.fill_nulls(df, "order_total", "median").collect()}
    pdf = pd.DataFrame(rows, columns=schemas.RAW_COLUMNS)
    for b, g in pdf.groupby("batch_id"):
        vals = sorted(v for v in g["order_total"] if _present(v))
        median = vals[max(1, math.ceil(0.5 * len(vals))) - 1]
        for seq, v in zip(g["ingest_seq"], g["order_total"]):
            assert got[seq] == (v if _present(v) else median)


def test_dedup_last_under_skew(skewed):
    rows, df = skewed
    got = sorted((r["batch_id"], r["ingest_seq"]) for r in
                 RP.deduplicate(df, ["order_id"], keep="last").collect())
    want = {}
    for r in rows:
        key = (r[0], r[2])
        want[key] = max(want.get(key, -1), r[1])
    assert got == sorted((b, s) for (b, _), s in want.items())
