"""Reply parsing, normalisation, guardrails and routes on hand-built replies.

All reply texts below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchguard.operators import diagnosis as D
from batchguard.operators import policy as P


def FIX(c):
    return '{"severity":"LO","recommended_action":"auto fix","confidence_score":%s}' % c


# reply, failed, total -> severity, action, confidence, guardrail, route, status
CASES = [
    (FIX("0.8"), 0, 7, "low", "AUTO_FIX", 0.8, None, "fix", "ok"),
    (FIX("0.79"), 0, 7, "low", "ALERT_ONLY", 0.79, P.MSG_CONFIDENCE, "alert", "ok"),
    (FIX("0.9"), 1, 10, "low", "AUTO_FIX", 0.9, None, "fix", "ok"),
    (FIX("0.9"), 1, 7, "low", "QUARANTINE", 0.9, P.MSG_FAILURE_RATIO, "quarantine", "ok"),
    (FIX("0.9"), 1, 0, "low", "AUTO_FIX", 0.9, None, "fix", "ok"),
    ("Result: " + FIX('"0.9"') + " done", 0, 7, "low", "AUTO_FIX", 0.9, None, "fix", "ok"),
    ('{"severity":"crit","recommended_action":"isolate"}', 0, 7, "critical", "ALERT_ONLY", 0.5,
     P.MSG_CRITICAL, "alert", "ok"),
    ('{"severity":"crit","recommended_action":"isolate"}', 1, 7, "critical", "QUARANTINE", 0.5,
     P.MSG_FAILURE_RATIO, "quarantine", "ok"),
    ('{"recommended_action":"revert"}', 0, 7, "medium", "ROLLBACK", 0.5, None, "alert", "ok"),
    ('{"severity":" high","recommended_action":"auto-fix"}', 0, 7, "medium", "ALERT_ONLY", 0.5,
     None, "alert", "ok"),
    ("{}", 0, 7, "medium", "ALERT_ONLY", 0.5, None, "alert", "ok"),
    ('{"severity":null}', 0, 7, "medium", "ALERT_ONLY", 0.5, None, "alert", "invalid_field"),
    (FIX('"high"'), 0, 7, "low", "ALERT_ONLY", 0.0, P.MSG_CONFIDENCE, "alert", "invalid_field"),
    (FIX("85"), 0, 7, "low", "ALERT_ONLY", 0.0, P.MSG_CONFIDENCE, "alert", "invalid_field"),
    ('{"severity":"lo","severity":"hi"}', 0, 7, "medium", "ALERT_ONLY", 0.3, None, "alert", "fallback"),
]

KEYWORDS = [
    ("Duplicate rows and missing ids", "Missing or null values detected"),
    ("{'root_cause':'negative'}", "Negative values in non-negative field"),
    ("DUPLICATE schema", "Duplicate records detected"),
    ("a prototype feed", "Schema or data type mismatch"),
    ('{"a":1} and {"b":2}', "Unable to parse"),
    ("", "Unable to parse"),
    (None, "Unable to parse"),
]


@pytest.fixture(scope="module")
def replies(spark):
    rows = [(i, 100 + i, 1, None, "m", c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "reply_id bigint, batch_id bigint, attempt int, "
                                       "requested_at timestamp, model_name string, reply_text string")


def test_parse_guard_route(spark, replies):
    counts = spark.createDataFrame([(100 + i, c[1], c[2]) for i, c in enumerate(CASES)],
                                   "batch_id bigint, failed_rules bigint, total_rules bigint")
    parsed = D.parse_replies(replies)
    out = P.apply_guardrails(parsed.join(counts, "batch_id"))
    got = {r["reply_id"]: r for r in out.collect()}
    for i, (_, _, _, sev, act, conf, guard, route, status) in enumerate(CASES):
        r = got[i]
        assert (r["severity"], r["recommended_action"], r["guardrail_applied"], r["route"],
                r["parse_status"]) == (sev, act, guard, route, status), (i, r)
        assert r["confidence_score"] == pytest.approx(conf), (i, r)


def test_keyword_fallback(spark):
    rows = [(i, 1, 1, None, "m", t) for i, (t, _) in enumerate(KEYWORDS)]
    df = spark.createDataFrame(rows, "reply_id bigint, batch_id bigint, attempt int, "
                                     "requested_at timestamp, model_name string, reply_text string")
    got = {r["reply_id"]: r for r in D.parse_replies(df).collect()}
    for i, (_, cause) in enumerate(KEYWORDS):
        assert got[i]["root_cause"] == cause
        assert got[i]["parse_status"] == "fallback"
        assert got[i]["confidence_score"] == pytest.approx(0.3)


def test_strict_object_rules(spark):
    texts = {
        '{"a":1}': True, "pre {\"a\": {\"b\": [1, 2]}} post": True,
        "{'a':1}": False, '{"a":1,"a":2}': False, '{"a":{"b":1,"b":2}}': False,
        '{"a":NaN}': False, '{"a":Infinity}': False, '{"a":1} {"b":2}': False,
        '{"a":1}, {"b":2}': False, "no braces": False, "": False, None: False,
        "```json\n{\"a\": 1}\n```": True,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply_text string")
    got = {r["reply_id"]: r for r in D.extract_diagnosis(df.union(df)).collect()}
    assert len(got) == len(texts)
    for i, (text, found) in enumerate(texts.items()):
        assert got[i]["json_found"] == found, text
        assert got[i]["json_text"] == (text[text.index("{"):text.rindex("}") + 1] if found else None)


def test_normalisers(spark):
    sev = {"CRIT": "critical", "Hi": "high", "med": "medium", "LO": "low", " high": "medium",
           "sev2": "medium"}
    act = {"Auto Fix": "AUTO_FIX", "autofix": "AUTO_FIX", "FIX": "AUTO_FIX", "isolate": "QUARANTINE",
           "Revert": "ROLLBACK", "auto-fix": "ALERT_ONLY", "notify": "ALERT_ONLY",
           "escalate": "ALERT_ONLY", "auto\tfix": "ALERT_ONLY"}
    df = spark.createDataFrame([(k,) for k in sev], "s string")
    got = dict(df.select("s", D.normalize_severity(F.col("s"))).collect())
    assert got == sev
    df = spark.createDataFrame([(k,) for k in act], "s string")
    got = dict(df.select("s", D.normalize_action(F.col("s"))).collect())
    assert got == act


def test_confidence_and_fix_type(spark):
    texts = {
        '{"confidence_score": 1}': (1.0, "ok", None),
        '{"confidence_score": "0.25"}': (0.25, "ok", None),
        '{"confidence_score": -0.1}': (0.0, "invalid_field", None),
        '{"confidence_score": true}': (0.0, "invalid_field", None),
        '{"fix_instructions": {"type": "deduplicate"}}': (0.5, "ok", "deduplicate"),
        '{"fix_instructions": {"type": 3}}': (0.5, "ok", None),
        '{"fix_instructions": "deduplicate"}': (0.5, "ok", None),
    }
    df = spark.createDataFrame([*enumerate(texts), (99, "no object")], "reply_id long, reply_text string")
    rows = {r["reply_id"]: r for r in D.diagnosis_defaults(df).collect()}
    assert set(rows) == set(range(len(texts)))
    for i, (c, s, f) in enumerate(texts.values()):
        r = rows[i]
        assert (r["confidence_score"], r["parse_status"], r["fix_type"]) == (pytest.approx(c), s, f), r
        assert (r["root_cause"], r["raw_severity"], r["raw_action"]) == ("Unknown", "medium", "ALERT_ONLY")


def test_latest_reply_per_batch(spark):
    rows = [(1, 7, 1, "2024-01-01 00:00:00", "m", "a"), (2, 7, 2, "2024-01-01 00:00:00", "m", "b"),
            (3, 7, 2, "2024-01-02 00:00:00", "m", "c"), (4, 7, 2, "2024-01-02 00:00:00", "m", "d"),
            (4, 7, 2, "2024-01-02 00:00:00", "m", "d"), (5, 8, 1, "2024-01-01 00:00:00", "m", "e")]
    df = spark.createDataFrame(rows, "reply_id bigint, batch_id bigint, attempt int, "
                                     "requested_at string, model_name string, reply_text string") \
        .withColumn("requested_at", F.to_timestamp("requested_at"))
    got = {r["batch_id"]: r["reply_id"] for r in D.latest_replies(D.parse_replies(df)).collect()}
    assert got == {7: 4, 8: 5}


def test_offline_reply_reads_back(spark):
    issues = spark.createDataFrame(
        [(1, 11, "ids_unique", "is_unique", "Failed"), (1, 12, "fresh", "freshness", "Failed"),
         (2, 13, "ids_complete", "is_complete", "Failed"), (3, 14, "totals", "compliance", "Failed"),
         (4, 15, "volume", "row_count_ratio", "Anomaly")],
        "batch_id bigint, rule_id bigint, rule_name string, rule_kind string, outcome string")
    cols = spark.createDataFrame([(11, ["customer_id", "order_id"]), (12, ["order_date"]),
                                  (13, ["order_id"]), (14, ["order_total"]), (15, [])],
                                 "rule_id bigint, columns array<string>")
    off = D.offline_diagnosis(issues, cols)
    replies = off.select(F.col("batch_id").alias("reply_id"), "batch_id", F.lit(1).alias("attempt"),
                         F.lit(None).cast("timestamp").alias("requested_at"),
                         F.lit("offline").alias("model_name"), "reply_text")
    parsed = {r["batch_id"]: r for r in D.parse_replies(replies).collect()}
    expect = {1: ("medium", "AUTO_FIX", "deduplicate"), 2: ("high", "QUARANTINE", None),
              3: ("medium", "AUTO_FIX", "fill_nulls"), 4: ("low", "ALERT_ONLY", None)}
    for b, (sev, act, fix) in expect.items():
        r = parsed[b]
        assert (r["severity"], r["recommended_action"], r["fix_type"], r["parse_status"]) == \
            (sev, act, fix, "ok")
        assert r["confidence_score"] == pytest.approx(0.9)
    first = {r["batch_id"]: r["first_issue_rule"] for r in off.collect()}
    assert first[1] == "ids_unique"
