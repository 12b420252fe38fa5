"""From quality summaries to diagnosis requests, and from free-text model
replies to normalised diagnoses.

Replies are parsed with Spark's own JSON and variant functions, so parsing
stays in the JVM and scales with the number of replies. A reply yields a
diagnosis from its JSON object when the text from its first ``{`` to its
last ``}`` is exactly one strict JSON object; otherwise from keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROMPT_PREFIX = "Analyze data quality issues: "

# Default field values of a diagnosis whose JSON lacks them.
DEFAULT_ROOT_CAUSE = "Unknown"
DEFAULT_SEVERITY = "medium"
DEFAULT_ACTION = "ALERT_ONLY"
DEFAULT_CONFIDENCE = 0.5

# Keyword fallback: the first matching group of substrings (in this order)
# sets the root cause; the fallback always has these severity, action and
# confidence values.
KEYWORD_CAUSES = [
    (("null", "missing"), "Missing or null values detected"),
    (("negative",), "Negative values in non-negative field"),
    (("duplicate",), "Duplicate records detected"),
    (("schema", "type"), "Schema or data type mismatch"),
]
UNPARSED_CAUSE = "Unable to parse"
FALLBACK_SEVERITY = "medium"
FALLBACK_ACTION = "ALERT_ONLY"
FALLBACK_CONFIDENCE = 0.3

# Severity spellings (lower-cased, not trimmed) and their normal form;
# anything else is "medium".
SEVERITY_NAMES = {
    "critical": "critical", "crit": "critical",
    "high": "high", "hi": "high",
    "medium": "medium", "med": "medium",
    "low": "low", "lo": "low",
}

# Action spellings (lower-cased, spaces turned into "_") and their normal
# form; anything else is "ALERT_ONLY".
ACTION_NAMES = {
    "auto_fix": "AUTO_FIX", "autofix": "AUTO_FIX", "fix": "AUTO_FIX",
    "quarantine": "QUARANTINE", "isolate": "QUARANTINE",
    "rollback": "ROLLBACK", "revert": "ROLLBACK",
}

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


# ---- requests ---------------------------------------------------------------

def diagnosis_prompts(summary_records: DataFrame) -> DataFrame:
    """Request text: the prefix followed by the summary as one JSON object."""
    body = F.to_json(F.struct("total_rules", "passed_rules", "failed_rules",
                              "anomalies_detected", "anomaly_details"),
                     {"ignoreNullFields": "false"})
    return summary_records.select("batch_id", F.concat(F.lit(PROMPT_PREFIX), body).alias("prompt"))


# ---- JSON extraction ----------------------------------------------------------

def json_candidate(text: Column) -> Column:
    """Text from the first ``{`` to the last ``}``, both included, or NULL."""
    found = F.regexp_extract(text, r"(?s)\{.*\}", 0)
    return F.when(found != "", found)


def with_json_text(df: DataFrame, text_col: str = "reply_text") -> DataFrame:
    """Add ``json_text``: the text from the first to the last brace, if it is exactly one
    strict JSON object, else NULL.

    Strict: double-quoted keys and strings, no repeated key at any depth, no NaN
    or Infinity, nothing but blanks after the object. Wrapped as ``[text,0]``,
    trailing content is a parse error or a third element. The candidate and its wrapped parse are computed once each, in their own
    projections."""
    out = df.withColumn("_cand", json_candidate(F.col(text_col)))
    out = out.withColumn("_elems", F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), F.col("_cand"), F.lit(",0]"))), "$", "array<variant>"))
    first = F.schema_of_variant(F.element_at("_elems", 1))
    ok = (F.size("_elems") == 2) & first.startswith("OBJECT")
    return out.withColumn("json_text", F.when(ok, F.col("_cand"))).drop("_cand", "_elems")


def extract_diagnosis(replies: DataFrame) -> DataFrame:
    """``reply_id, json_found, json_text`` for each distinct reply."""
    out = with_json_text(replies.dropDuplicates(["reply_id"]))
    return out.select("reply_id", F.col("json_text").isNotNull().alias("json_found"), "json_text")


# ---- keyword fallback -----------------------------------------------------------

def keyword_cause(text: Column) -> Column:
    lowered = F.lower(text)
    expr = None
    for words, cause in KEYWORD_CAUSES:
        hit = None
        for w in words:
            c = lowered.contains(w)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(cause)) if expr is None else expr.when(hit, F.lit(cause))
    return F.coalesce(expr.otherwise(F.lit(UNPARSED_CAUSE)), F.lit(UNPARSED_CAUSE))


def keyword_diagnosis(replies: DataFrame) -> DataFrame:
    return replies.dropDuplicates(["reply_id"]).select(
        "reply_id", keyword_cause(F.col("reply_text")).alias("root_cause"),
        F.lit(FALLBACK_SEVERITY).alias("severity"), F.lit(FALLBACK_ACTION).alias("recommended_action"),
        F.lit(FALLBACK_CONFIDENCE).alias("confidence_score"),
        F.lit(None).cast("string").alias("fix_type"))


# ---- fields of a found object ------------------------------------------------------

def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(f: Column, default: str) -> tuple[Column, Column]:
    """(value, invalid) of a parsed field: absent gives the default; null or
    a non-string value gives it too, marked invalid."""
    is_string = _kind(f) == "STRING"
    value = F.when(f.isNull(), F.lit(default)).when(is_string, F.variant_get(f, "$", "string")) \
        .otherwise(F.lit(default))
    invalid = f.isNotNull() & ~F.coalesce(is_string, F.lit(False))
    return value, invalid


def _confidence(f: Column) -> tuple[Column, Column]:
    """Absent: 0.5. A number (or decimal text) within [0, 1]: itself. Else 0.0, invalid."""
    kind = _kind(f)
    is_number = F.lit(False)
    for t in _NUMBER_TYPES:
        is_number = is_number | kind.startswith(t)
    text = F.trim(F.variant_get(f, "$", "string"))
    number = F.when(is_number, F.try_variant_get(f, "$", "double")) \
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    ok = number.isNotNull() & ~F.isnan(number) & (number >= 0) & (number <= 1)
    ok = F.coalesce(ok, F.lit(False))
    value = F.when(f.isNull(), F.lit(DEFAULT_CONFIDENCE)).when(ok, number).otherwise(F.lit(0.0))
    return value.cast("double"), f.isNotNull() & ~ok


def fix_object(v: Column) -> Column:
    """The ``fix_instructions`` value when it is a JSON object, else NULL."""
    f = _field(v, "fix_instructions")
    return F.when(_kind(f).startswith("OBJECT"), f)


def fix_type(v: Column) -> Column:
    t = _field(fix_object(v), "type")
    return F.when(_kind(t) == "STRING", F.variant_get(t, "$", "string"))


FIELD_COLUMNS = ["root_cause", "raw_severity", "raw_action", "confidence_score", "fix_type",
                 "parse_status"]


def with_diagnosis_fields(df: DataFrame, json_col: str = "json_text") -> DataFrame:
    """Add the five diagnosis fields of the strict JSON object in ``json_col``
    (defaults filled, ``parse_status`` ok or invalid_field).

    The object is parsed once and each field extracted once, in their own
    projections, so the per-field rules reuse them instead of re-parsing.
    """
    parsed = df.withColumn("_v", F.parse_json(F.col(json_col)))
    v = F.col("_v")
    parsed = parsed.withColumns({
        "_root": F.try_variant_get(v, "$.root_cause", "string"),
        "_sev": _field(v, "severity"), "_act": _field(v, "recommended_action"),
        "_conf": _field(v, "confidence_score"), "_fix": fix_type(v)})
    severity, bad_severity = _string_field(F.col("_sev"), DEFAULT_SEVERITY)
    action, bad_action = _string_field(F.col("_act"), DEFAULT_ACTION)
    confidence, bad_confidence = _confidence(F.col("_conf"))
    status = F.when(bad_severity | bad_action | bad_confidence, F.lit("invalid_field")) \
        .otherwise(F.lit("ok"))
    out = parsed.withColumns({
        "root_cause": F.coalesce(F.col("_root"), F.lit(DEFAULT_ROOT_CAUSE)),
        "raw_severity": severity, "raw_action": action, "confidence_score": confidence,
        "fix_type": F.col("_fix"), "parse_status": status})
    return out.drop("_v", "_root", "_sev", "_act", "_conf", "_fix")


def diagnosis_defaults(replies: DataFrame) -> DataFrame:
    found = extract_diagnosis(replies).filter("json_found")
    return with_diagnosis_fields(found).select("reply_id", *FIELD_COLUMNS)


def normalize_severity(raw: Column) -> Column:
    return F.coalesce(F.try_element_at(_map(SEVERITY_NAMES), F.lower(raw)), F.lit("medium"))


def normalize_action(raw: Column) -> Column:
    key = F.replace(F.lower(raw), F.lit(" "), F.lit("_"))
    return F.coalesce(F.try_element_at(_map(ACTION_NAMES), key), F.lit("ALERT_ONLY"))


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply id (a reply stored twice is an identical copy).

    Replies without an id (stand-ins made in this run) are all kept.
    """
    with_id = replies.filter(F.col("reply_id").isNotNull()).dropDuplicates(["reply_id"])
    return with_id.unionByName(replies.filter(F.col("reply_id").isNull()))


def parse_replies(replies: DataFrame) -> DataFrame:
    """One normalised diagnosis per distinct reply.

    Columns: reply_id, batch_id, attempt, requested_at, root_cause, severity,
    recommended_action, confidence_score, fix_type, parse_status, json_text.
    """
    base = with_json_text(distinct_replies(replies).select(
        "reply_id", "batch_id", "attempt", "requested_at", "reply_text"))
    base = with_diagnosis_fields(base)
    found = F.col("json_text").isNotNull()
    text = F.col("reply_text")
    return base.select(
        "reply_id", "batch_id", "attempt", "requested_at",
        F.when(found, F.col("root_cause")).otherwise(keyword_cause(text)).alias("root_cause"),
        F.when(found, normalize_severity(F.col("raw_severity")))
         .otherwise(F.lit(FALLBACK_SEVERITY)).alias("severity"),
        F.when(found, normalize_action(F.col("raw_action")))
         .otherwise(F.lit(FALLBACK_ACTION)).alias("recommended_action"),
        F.when(found, F.col("confidence_score"))
         .otherwise(F.lit(FALLBACK_CONFIDENCE)).cast("double").alias("confidence_score"),
        F.when(found, F.col("fix_type")).alias("fix_type"),
        F.when(found, F.col("parse_status")).otherwise(F.lit("fallback")).alias("parse_status"),
        "json_text")


def latest_replies(parsed: DataFrame) -> DataFrame:
    """The reply used per batch: highest attempt, then latest request, then id."""
    pick = parsed.groupBy("batch_id").agg(
        F.max(F.struct("attempt", "requested_at", "reply_id")).alias("_pick"))
    return parsed.join(pick.select(F.col("_pick.reply_id").alias("reply_id")), "reply_id")


# ---- offline stand-in diagnosis ------------------------------------------------------

# Stand-in diagnosis by the kind of the first broken rule:
# (severity, recommended action, repair type, repair option name, option value).
OFFLINE_BY_KIND = {
    "is_complete": ("high", "quarantine", None, None, None),
    "is_unique": ("medium", "auto_fix", "deduplicate", None, None),
    "values_at_least": ("medium", "auto_fix", "remove_negatives", "action", "remove"),
    "values_at_most": ("medium", "auto_fix", "filter_outliers", "method", "iqr"),
    "compliance": ("medium", "auto_fix", "fill_nulls", "strategy", "median"),
}
OFFLINE_OTHER = ("low", "alert", None, None, None)
OFFLINE_CONFIDENCE = 0.9


def offline_diagnosis(issues: DataFrame, rule_columns: DataFrame) -> DataFrame:
    """Deterministic diagnosis from each batch's first broken rule (smallest rule_id).

    ``issues``: failed or anomalous outcomes; ``rule_columns``: rule_id, columns.
    """
    first = issues.groupBy("batch_id").agg(
        F.min(F.struct("rule_id", "rule_name", "rule_kind", "outcome")).alias("f"))
    first = first.select("batch_id", "f.*").join(rule_columns, "rule_id", "left")
    kind = F.col("rule_kind")

    def pick(i):
        expr = None
        for k, spec in OFFLINE_BY_KIND.items():
            val = F.lit(spec[i])
            expr = F.when(kind == k, val) if expr is None else expr.when(kind == k, val)
        return expr.otherwise(F.lit(OFFLINE_OTHER[i]))

    severity, action, ftype = pick(0), pick(1), pick(2).cast("string")
    is_dedup = ftype == "deduplicate"
    column = F.element_at("columns", 1)
    fix = F.when(ftype.isNotNull(), F.struct(
        ftype.alias("type"),
        F.when(~is_dedup, column).alias("column"),
        F.when(is_dedup, F.col("columns")).alias("key_columns"),
        F.when(ftype == "fill_nulls", F.lit("median")).alias("strategy"),
        F.when(ftype == "remove_negatives", F.lit("remove")).alias("action"),
        F.when(ftype == "filter_outliers", F.lit("iqr")).alias("method")))
    cause = F.concat(F.lit("Rule "), F.col("rule_name"), F.lit(" ("), kind, F.lit(") "),
                     F.lower(F.col("outcome")))
    reply = F.to_json(F.struct(cause.alias("root_cause"), severity.alias("severity"),
                               action.alias("recommended_action"),
                               F.lit(OFFLINE_CONFIDENCE).alias("confidence_score"),
                               fix.alias("fix_instructions")))
    return first.select(
        "batch_id", F.col("rule_name").alias("first_issue_rule"), severity.alias("severity"),
        action.alias("recommended_action"), ftype.alias("fix_type"),
        F.when(ftype.isNotNull(), column).alias("fix_column"),
        F.lit(OFFLINE_CONFIDENCE).alias("confidence_score"), reply.alias("reply_text"))


# ---- repair plans --------------------------------------------------------------

_PLAN_FIELDS = [("type", "string"), ("column", "string"), ("strategy", "string"),
                ("action", "string"), ("key_columns", "array<string>"), ("keep", "string"),
                ("method", "string"), ("threshold", "double"), ("value", "string"),
                ("target_type", "string"), ("order_by", "array<string>")]


def fix_plan(json_text: Column) -> Column:
    """The reply's repair plan as a struct, plus ``malformed`` when a field is
    present with the wrong JSON type. NULL when the reply has no plan object."""
    obj = fix_object(F.parse_json(json_text))
    fields, bad = [], F.lit(False)
    for name, dtype in _PLAN_FIELDS:
        raw = _field(obj, name)
        if name == "value":  # a constant may be sent as a number or as text
            value = F.when(~_kind(raw).rlike("^(OBJECT|ARRAY|BOOLEAN|VOID)"),
                           F.variant_get(raw, "$", "string"))
        elif dtype == "string":
            value = F.when(_kind(raw) == "STRING", F.variant_get(raw, "$", "string"))
        elif dtype == "double":
            value = F.try_variant_get(raw, "$", "double")
        else:
            value = F.try_variant_get(raw, "$", dtype)
        missing = raw.isNull() | F.is_variant_null(raw)
        bad = bad | (~F.coalesce(missing, F.lit(True)) & value.isNull())
        fields.append(value.alias(name))
    return F.when(obj.isNotNull(), F.struct(*fields, bad.alias("malformed")))
