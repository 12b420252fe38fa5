"""Monitoring operators against hand-built cases and plain Python."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest

from batchguard import schemas
from batchguard.operators import drift, incidents, landings, limits
from batchguard.operators.rules import Rule

NAN, INF = float("nan"), float("inf")
DAY = datetime(2025, 3, 1)


def orders(spark, rows):
    """Order rows from partial ones: (batch_id, ingest_seq, order_id, total, units, file, date)."""
    return spark.createDataFrame(
        [(b, seq, oid, 7, total, date, units, "EUR", file) for b, seq, oid, total, units, file, date in rows],
        schemas.RAW_ORDERS)


def batches(spark, rows):
    """Batches from (batch_id, context, source, month, landed, files)."""
    return spark.createDataFrame(
        [(b, context, source, datetime(2024, month, 1), DAY if landed else None, DAY if landed else None,
          None, files) for b, context, source, month, landed, files in rows], schemas.LOAD_BATCHES)


def test_reconcile_names_the_first_status_that_applies(spark):
    def row(b, seq, file):
        return (b, seq, 1, 1.0, "1", file, DAY)

    rows = orders(spark, [row(1, 1, "a"), row(1, 1, "a"), row(1, 2, "b"), row(2, 1, "a"),
                          row(3, 1, "a"), row(3, 2, "A"), row(9, 1, "x")])
    known = batches(spark, [(1, "c", "s", 1, True, 2), (2, "c", "s", 2, True, 2), (3, "c", "s", 3, True, 1),
                            (4, "c", "s", 4, True, 0), (5, "c", "s", 5, False, 0)])
    got = {r.batch_id: (r.files_received, r.rows_received, r.repeated_rows, r.status)
           for r in landings.reconcile(rows, known).collect()}
    assert got == {1: (2, 3, 1, "COMPLETE"), 2: (1, 1, 0, "SHORT"), 3: (2, 2, 0, "SURPLUS"),
                   4: (0, 0, 0, "EMPTY"), 5: (0, 0, 0, "MISSING"), 9: (1, 1, 0, "UNEXPECTED")}


def largest_gap(own, pool):
    points = set(own) | set(pool)
    return max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in pool) / len(pool))
               for x in points)


def test_drift_equals_the_largest_gap_over_all_amounts(spark):
    rng = random.Random(5)
    feeds, rows, values = [(s, m) for s in "ab" for m in range(1, 13)] + [("z", 1)], [], {}
    for b, (source, month) in enumerate(feeds):
        n = 0 if b in (4, 14) else rng.choice([1, 3, 40, 120])
        mean = rng.choice([0, 0, 500])
        vals = [rng.choice([round(rng.gauss(mean, 90), 1), 5.0, -5.0, 0.0, -0.0, None, NAN])
                for _ in range(n)] + ([INF, -INF, 1e300] if b == 7 else [])
        values[b] = [v for v in vals if v is not None and not math.isnan(v)]
        rows += [(b, i, i, v, "1", "f", DAY) for i, v in enumerate(vals)]
    known = batches(spark, [(b, "c", s, m, True, 1) for b, (s, m) in enumerate(feeds)])
    got = {r.batch_id: r for r in drift.distribution_drift(orders(spark, rows), known).collect()}
    assert set(got) == set(values)
    for b, (source, month) in enumerate(feeds):
        earlier = [e for e, (s, m) in enumerate(feeds) if s == source and m < month][-10:]
        pool = [v for e in earlier for v in values[e]]
        assert (got[b].totals, got[b].history_totals) == (len(values[b]), len(pool))
        if len(earlier) < 3 or not pool or not values[b]:
            assert got[b].distance is None
        else:
            assert got[b].distance == pytest.approx(largest_gap(values[b], pool), abs=1e-12)


def test_suggested_limit_is_the_strictest_that_enough_batches_meet(spark):
    def rule(i, kind, enabled=True):
        return (i, "c", f"r{i}", kind, ["order_total"], 1.0, 2.0, 0.5, 24.0, "all", enabled)

    rules = spark.createDataFrame(
        [rule(1, "values_at_least"), rule(2, "values_at_most"), rule(3, "freshness"), rule(4, "compliance"),
         rule(5, "is_complete"), rule(6, "values_at_most", False), rule(7, "row_count_ratio")],
        schemas.QUALITY_RULES)
    measured = [float(v) for v in range(1, 41)]
    outcomes = [(i, "Passed" if v < 31 else "Failed", v) for i in (1, 2, 5) for v in measured] + [
        (3, "Failed", None), (7, "Anomaly", 0.5), (7, "Passed", None), (7, "Passed", 0.5), (7, "Passed", 0.9)]
    outcomes = spark.createDataFrame(outcomes, "rule_id long, outcome string, actual_value double") \
        .join(rules.select("rule_id", "rule_kind"), "rule_id")
    got = {r.rule_id: (r.current_limit, r.batches, r.pass_rate, r.measured, r.suggested_limit)
           for r in limits.suggest_limits(rules, outcomes).collect()}
    # 38 of the 40 values are 95%.
    assert got == {1: (1.0, 40, 0.75, 40, 3.0), 2: (2.0, 40, 0.75, 40, 38.0), 3: (24.0, 1, 0.0, 0, None),
                   4: (0.5, 0, None, 0, None), 7: (0.5, 4, 0.75, 3, 0.5)}


def test_advice_counts_incidents_once_and_breaks_ties(spark):
    def incident(i, cause, route, fix, outcome, at=1):
        return (f"i{i}", datetime(2023, 1, at), "c", "s", i, outcome, route, cause, "low", fix, 1, 1)

    log = spark.createDataFrame([
        incident(1, " Late FILE ", "fix", "b", "success"), incident(1, " Late FILE ", "fix", "b", "success"),
        incident(2, "late file", "fix", "a", "FAILED", 1), incident(2, "late file", "fix", "a", "SUCCESS", 2),
        incident(3, "late file\t", "fix", "b", "FAILED"), incident(4, "late file", "alert", None, "ALERTED"),
        incident(5, "late file", "fix", None, "SUCCESS"), incident(6, "tie", "fix", "y", "SUCCESS"),
        incident(7, "tie", "fix", "x", "SUCCESS"), incident(8, "lost", "fix", "x", "FAILED")],
        schemas.INCIDENTS)
    asked = spark.createDataFrame([(1, "LATE file", "p"), (2, "Tie", None), (3, "lost ", "x"), (4, "new", "x")],
                                  "batch_id long, root_cause string, fix_type string")
    got = {r.batch_id: tuple(r)[1:] for r in incidents.advise(asked, log).collect()}
    assert got == {1: ("late file", "p", 5, 4, 3, "a"), 2: ("tie", None, 2, 2, 2, "x"),
                   3: ("lost", "x", 1, 1, 0, None), 4: ("new", "x", 0, 0, 0, None)}
