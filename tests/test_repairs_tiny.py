"""Repairs on a tiny hand-built batch, plus properties of the repairs."""

from __future__ import annotations

import math

import pytest

from batchguard.operators import quantiles
from batchguard.operators import repairs as RP
from batchguard.operators.quantiles import approx_quantiles, exact_lower_quantiles

# id, x: the values the repair examples are stated on (row 5 is missing).
TINY = [(1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0), (5, None), (6, -10.0), (7, 20.0), (8, 1000.0)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame([(1, i, x) for i, x in TINY], "batch_id bigint, id bigint, x double")


def values(df):
    return {r["id"]: r["x"] for r in df.collect()}


def test_fills(tiny):
    assert values(RP.fill_nulls(tiny, "x", "mean"))[5] == pytest.approx(1110 / 7)
    assert values(RP.fill_nulls(tiny, "x", "median"))[5] == 20.0
    assert values(RP.fill_nulls(tiny, "x", "mode"))[5] == 20.0
    assert values(RP.fill_nulls(tiny, "x", "constant", value=0))[5] == 0.0
    approx = values(RP.fill_nulls(tiny, "x", "median", exact=False))[5]
    assert approx in {10.0, 20.0, 30.0}


def test_fill_is_idempotent(tiny):
    once = RP.fill_nulls(tiny, "x", "mean")
    assert values(RP.fill_nulls(once, "x", "mean")) == values(once)


def test_negatives(tiny):
    assert sorted(values(RP.fix_negatives(tiny, "x", "remove"))) == [1, 2, 3, 4, 7, 8]
    absolute = values(RP.fix_negatives(tiny, "x", "absolute"))
    assert absolute[6] == 10.0 and absolute[5] is None
    zero = values(RP.fix_negatives(tiny, "x", "zero"))
    assert zero[6] == 0.0 and zero[5] is None


def test_dedup_first_last(tiny):
    first = RP.deduplicate(tiny, ["x"], keep="first", order_by=("id",))
    last = RP.deduplicate(tiny, ["x"], keep="last", order_by=("id",))
    assert 7 not in values(first) and 2 in values(first)
    assert 2 not in values(last) and 7 in values(last)
    assert RP.deduplicate(tiny, ["x"]).count() == 7


def test_outliers(tiny):
    assert sorted(values(RP.filter_outliers(tiny, "x", "iqr", 1.5))) == [1, 2, 3, 4, 6, 7]
    assert sorted(values(RP.filter_outliers(tiny, "x", "zscore", 3))) == [1, 2, 3, 4, 6, 7, 8]
    assert sorted(values(RP.filter_outliers(tiny, "x", "zscore", 2))) == [1, 2, 3, 4, 6, 7]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 1, float("nan")), (1, 2, 4.0), (1, 3, 8.0)],
                               "batch_id bigint, id bigint, x double")
    assert values(RP.fill_nulls(df, "x", "mean"))[1] == 6.0
    assert sorted(values(RP.fix_negatives(df, "x", "remove"))) == [2, 3]
    assert math.isnan(values(RP.fix_negatives(df, "x", "zero"))[1])


def test_batches_never_mix(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 10.0), (2, 3, None), (2, 4, 30.0), (3, 5, None)],
                               "batch_id bigint, id bigint, x double")
    got = values(RP.fill_nulls(df, "x", "mean"))
    assert got == {1: 10.0, 2: 10.0, 3: 30.0, 4: 30.0, 5: None}


def test_cast_plain_int(spark):
    # Made-up unit texts covering the accepted and refused forms.
    texts = {"3": 3, " 2": 2, "03": 3, "+7": 7, "-1": -1, "\t9 ": 9, "4.0": None, "1,000": None,
             "NULL": None, "two": None, "": None, "４": None, "2147483648": None,
             "-2147483648": -2147483648, None: None}
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "batch_id bigint, id bigint, units string")
    got = {r["id"]: (r["units"], r["cast_failed"]) for r in RP.cast_plain_int(df, "units").collect()}
    for i, (t, want) in enumerate(texts.items()):
        assert got[i][0] == want, t
        assert got[i][1] == (t is not None and want is None), t


def test_exact_quantiles_match_sorting(spark):
    import random
    rng = random.Random(7)
    rows = []
    for b in range(4):
        n = [1, 2, 37, 5000][b]
        rows += [(b, float(rng.choice(range(300))) if b == 3 else rng.uniform(-5, 5)) for _ in range(n)]
    df = spark.createDataFrame(rows, "batch_id bigint, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r["batch_id"]: r for r in exact_lower_quantiles(df, ["batch_id"], "v", probs).collect()}
    for b in range(4):
        vals = sorted(v for bb, v in rows if bb == b)
        for i, p in enumerate(probs):
            k = max(1, math.ceil(p * len(vals)))
            assert got[b][f"q{i}"] == vals[k - 1], (b, p)


def test_approx_quantile_rank_error(spark):
    import random
    rng = random.Random(3)
    rows = [(0, rng.uniform(0, 1000)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "batch_id bigint, v double")
    q = approx_quantiles(df, ["batch_id"], "v", [0.25, 0.5, 0.75], RP.APPROX_ACCURACY).collect()[0]
    vals = sorted(v for _, v in rows)
    n = len(vals)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        est = q[f"q{i}"]
        below = sum(1 for v in vals if v < est)
        at_most = sum(1 for v in vals if v <= est)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_dedup_keeps_null_keys_as_one_group(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 2), (2, None, 3), (1, 5, 4)],
                               "batch_id bigint, k bigint, seq bigint")
    out = RP.deduplicate(df, ["k"], keep="last", order_by=("seq",))
    assert sorted(r["seq"] for r in out.collect()) == [2, 3, 4]


def test_exact_quantiles_with_refinement_rounds(spark):
    import random
    rng = random.Random(11)
    # Many repeated values and one big group, with a tiny band limit so the
    # refinement rounds run.
    rows = [(0, float(rng.randint(0, 2000))) for _ in range(30000)] + [(1, 5.0), (1, 7.0)]
    df = spark.createDataFrame(rows, "batch_id bigint, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r["batch_id"]: r for r in
           exact_lower_quantiles(df, ["batch_id"], "v", probs, band_limit=10).collect()}
    for b in (0, 1):
        vals = sorted(v for bb, v in rows if bb == b)
        for i, p in enumerate(probs):
            k = max(1, math.ceil(p * len(vals)))
            assert got[b][f"q{i}"] == vals[k - 1], (b, p)


def test_exact_quantiles_when_the_sketch_misses_the_rank(spark, monkeypatch):
    # A negative margin puts both ends of the first bracket on the wrong side.
    monkeypatch.setattr(quantiles, "BRACKET_MARGIN", -50)
    df = spark.range(1, 5001).selectExpr("1L as batch_id", "double(id) as v")
    got = exact_lower_quantiles(df, ["batch_id"], "v", [0.25, 0.5]).first()
    assert (got["q0"], got["q1"]) == (1250.0, 2500.0)


def test_exact_quantiles_of_values_repeated_beyond_the_band_limit(spark):
    df = spark.range(4000).selectExpr("1L as batch_id", "double(id % 2) as v")
    got = exact_lower_quantiles(df, ["batch_id"], "v", [0.25, 0.5, 0.75], band_limit=1).first()
    assert (got["q0"], got["q1"], got["q2"]) == (0.0, 0.0, 1.0)
