"""Quality rules evaluated per batch.

A ruleset is data (one row per rule in a rules table) and is turned into a
plan, never interpreted row by row: every rule contributes aggregate
expressions to ONE ``groupBy(batch_id)`` over the order rows, so any number
of rules costs a single scan with map-side partial aggregation. Uniqueness
needs counts per key and runs as its own pre-aggregated pass. Volume rules
compare a batch with the earlier batches of its feed through a window over
the small per-batch table, never over rows.

Outcome of a rule: ``Passed``, ``Failed``, or ``Anomaly`` for volume rules.
Missing means NULL, or NaN in a floating column; bounds and statistics skip
missing values. A missing bound means "unbounded"; a rule missing its
threshold or age limit cannot pass (it fails closed) but still reports its
actual value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.functions.columns import (at_or_after_age_limit, hours_between, is_plain_int,
                                          present, present_value)

CHECK_KINDS = ("is_complete", "is_unique", "values_at_least", "values_at_most",
               "compliance", "row_count_ratio", "freshness")
METRIC_KINDS = ("metric_row_count", "metric_completeness", "metric_mean",
                "metric_stddev", "metric_distinct_count")

PASSED, FAILED, ANOMALY = "Passed", "Failed", "Anomaly"

# Volume history: up to this many earlier batches of the same feed, and at
# least this many before a volume rule judges at all.
HISTORY_BATCHES = 10
MIN_HISTORY = 3

BATCH_KEYS = ("batch_id", "context", "source", "period_start", "checked_at")

OUTCOME_SCHEMA = "batch_id bigint, rule_id bigint, rule_name string, rule_kind string, " \
                 "outcome string, actual_value double"


def _num(value):
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


@dataclass(frozen=True)
class Rule:
    """One rule or analyzer of a ruleset (context)."""
    rule_id: int
    context: str
    rule_name: str
    rule_kind: str
    columns: tuple = field(default_factory=tuple)
    lower_bound: float | None = None
    upper_bound: float | None = None
    threshold: float | None = None
    max_age_hours: float | None = None
    freshness_mode: str | None = None
    enabled: bool = True

    @property
    def is_metric(self) -> bool:
        return self.rule_kind.startswith("metric_")


def load_rules(rules_df: DataFrame, enabled_only: bool = True) -> list[Rule]:
    """Read a rules table into the driver as the plan's configuration."""
    if enabled_only:
        rules_df = rules_df.filter(F.col("enabled"))
    rules = [Rule(rule_id=r["rule_id"], context=r["context"], rule_name=r["rule_name"],
                  rule_kind=r["rule_kind"], columns=tuple(r["columns"] or ()),
                  lower_bound=_num(r["lower_bound"]), upper_bound=_num(r["upper_bound"]),
                  threshold=_num(r["threshold"]), max_age_hours=_num(r["max_age_hours"]),
                  freshness_mode=r["freshness_mode"], enabled=bool(r["enabled"]))
             for r in rules_df.collect()]
    for rule in rules:
        if rule.rule_kind not in CHECK_KINDS + METRIC_KINDS:
            raise ValueError(f"rule {rule.rule_id}: unknown kind {rule.rule_kind!r}")
    return sorted(rules, key=lambda r: r.rule_id)


def check_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.enabled and not r.is_metric]


def metric_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.enabled and r.is_metric]


def column_type(schema: T.StructType, name: str) -> T.DataType:
    if name not in schema.fieldNames():
        raise ValueError(f"rule reads column {name!r}, which the rows do not have")
    return schema[name].dataType


def complies(rule: Rule, schema: T.StructType) -> Column:
    """Whether a row conforms: plain integer text for a string column, else a
    present value within the rule's inclusive bounds."""
    preds = []
    for name in rule.columns:
        dtype = column_type(schema, name)
        if isinstance(dtype, T.StringType):
            preds.append(is_plain_int(name))
            continue
        pred = present(name, dtype)
        if rule.lower_bound is not None:
            pred = pred & (F.col(name) >= F.lit(rule.lower_bound))
        if rule.upper_bound is not None:
            pred = pred & (F.col(name) <= F.lit(rule.upper_bound))
        preds.append(pred)
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


def only_column(rule: Rule) -> str:
    if len(rule.columns) != 1:
        raise ValueError(f"rule {rule.rule_id} ({rule.rule_kind}) needs exactly one column")
    return rule.columns[0]


def rule_aggregates(rules: list[Rule], schema: T.StructType) -> dict[str, tuple[Column, bool]]:
    """Aggregate expressions the rules need, by name, with a flag for counts.

    Equal expressions of different rules are computed once by the optimizer.
    """
    aggs: dict[str, tuple[Column, bool]] = {"row_count": (F.count(F.lit(1)), True)}
    for r in rules:
        rid = r.rule_id
        kind = r.rule_kind
        if kind == "is_complete":
            pred = F.lit(True)
            for name in r.columns:
                pred = pred & present(name, column_type(schema, name))
            aggs[f"complete_{rid}"] = (F.count_if(pred), True)
        elif kind == "values_at_least":
            name = only_column(r)
            aggs[f"min_{rid}"] = (F.min(present_value(name, column_type(schema, name))), False)
        elif kind == "values_at_most":
            name = only_column(r)
            aggs[f"max_{rid}"] = (F.max(present_value(name, column_type(schema, name))), False)
        elif kind == "compliance":
            aggs[f"comply_{rid}"] = (F.count_if(complies(r, schema)), True)
        elif kind == "freshness":
            name = only_column(r)
            column_type(schema, name)
            agg = F.min if (r.freshness_mode or "latest") == "all" else F.max
            aggs[f"fresh_{rid}"] = (agg(name), False)
        elif kind == "metric_row_count":
            aggs[f"metric_{rid}"] = (F.count(F.lit(1)).cast("double"), False)
        elif kind == "metric_completeness":
            name = only_column(r)
            aggs[f"present_{rid}"] = (F.count_if(present(name, column_type(schema, name))), True)
        elif kind == "metric_mean":
            name = only_column(r)
            aggs[f"metric_{rid}"] = (F.avg(present_value(name, column_type(schema, name))).cast("double"), False)
        elif kind == "metric_stddev":
            name = only_column(r)
            aggs[f"metric_{rid}"] = (F.stddev_pop(present_value(name, column_type(schema, name))), False)
        elif kind == "metric_distinct_count":
            column_type(schema, only_column(r))
    return aggs


def distinct_name(column: str) -> str:
    return f"distinct__{column}"


def key_counts(rows: DataFrame, key_sets: list[tuple[str, ...]],
               distinct: list[str] | None = None) -> DataFrame | None:
    """Per batch: uniqueness counts per key set and distinct present values per column.

    Rows are first reduced to counts per batch and union of all key columns
    (partial aggregation collapses repeated keys map-side, and one exchange
    serves every key set); each key set or column is then rolled up from
    that much smaller table, so no aggregate of the main pass has to ride
    along a per-key shuffle. Keys with a NULL part (NaN too, for floating
    columns) are ignored.
    Columns: ``batch_id``, ``uq_keys_<i>``, ``uq_singles_<i>`` per key set,
    ``distinct__<column>`` per distinct column.
    """
    distinct = list(distinct or [])
    if not key_sets and not distinct:
        return None
    union: list[str] = []
    for keys in list(key_sets) + [(c,) for c in distinct]:
        for k in keys:
            if k not in union:
                union.append(k)
    base = rows.groupBy("batch_id", *union).agg(F.count(F.lit(1)).alias("_n"))
    parts = []
    for i, keys in enumerate(key_sets):
        # Keys with a NULL part are counted out here rather than filtered
        # before, so every roll-up reuses the same pre-aggregated exchange.
        part = base
        if set(keys) != set(union):
            part = part.groupBy("batch_id", *keys).agg(F.sum("_n").alias("_n"))
        complete = F.lit(True)
        for k in keys:
            complete = complete & present(k, rows.schema[k].dataType)
        parts.append(part.groupBy("batch_id").agg(
            F.count_if(complete).alias(f"uq_keys_{i}"),
            F.count_if(complete & (F.col("_n") == 1)).alias(f"uq_singles_{i}")))
    for c in distinct:
        part = base if union == [c] else base.groupBy("batch_id", c).agg(F.sum("_n").alias("_n"))
        # Every count is above 0; reading it keeps this exchange equal to the
        # others', which a plan without counts would not be.
        parts.append(part.groupBy("batch_id").agg(
            F.count_if(present(c, rows.schema[c].dataType) & (F.col("_n") > 0))
            .alias(distinct_name(c))))
    result = parts[0]
    for part in parts[1:]:
        result = result.join(part, "batch_id", "full")
    return result


def batch_profile(rows: DataFrame, batches: DataFrame, rules: list[Rule]) -> tuple[DataFrame, list]:
    """One row per batch of ``batches`` with every aggregate the rules need.

    Returns the profile and the uniqueness key sets it carries counts for.
    Batches without rows get a row count of 0 and NULL statistics.
    """
    schema = rows.schema
    aggs = rule_aggregates(rules, schema)
    grouped = rows.groupBy("batch_id").agg(*[expr.alias(name) for name, (expr, _) in aggs.items()])
    key_sets = []
    for r in rules:
        if r.rule_kind == "is_unique":
            for name in r.columns:
                column_type(schema, name)
            if tuple(r.columns) not in key_sets:
                key_sets.append(tuple(r.columns))
    distinct = []
    for r in rules:
        if r.rule_kind == "metric_distinct_count" and only_column(r) not in distinct:
            distinct.append(only_column(r))
    keyed = key_counts(rows, key_sets, distinct)
    if keyed is not None:
        grouped = grouped.join(keyed, "batch_id", "left")
    profile = batches.select(*BATCH_KEYS).join(grouped, "batch_id", "left")
    counts = [name for name, (_, is_count) in aggs.items() if is_count]
    counts += [c for c in grouped.columns if c.startswith("uq_") or c.startswith("distinct__")]
    return profile.fillna(0, subset=counts), key_sets


def volume_history(profile: DataFrame) -> DataFrame:
    """Mean row count of up to 10 immediately earlier batches of the same feed.

    Columns ``batch_id``, ``hist_n`` (batches in the window), ``hist_mean``.
    The window runs over one row per batch, ordered by period start.
    """
    w = (Window.partitionBy("source").orderBy("period_start", "batch_id")
         .rowsBetween(-HISTORY_BATCHES, -1))
    return profile.select(
        "batch_id",
        F.count("row_count").over(w).alias("hist_n"),
        F.avg("row_count").over(w).alias("hist_mean"))


def _applies(r: Rule) -> Column:
    """A rule applies to the batches of its context; a rule without a context to all."""
    return F.lit(True) if r.context is None else F.col("context") == F.lit(r.context)


def _param(value: float | None) -> Column:
    """A rule parameter as a literal; a missing threshold or age limit is NULL,
    so the comparison fails and the rule fails closed."""
    return F.lit(value).cast("double")


def _passed_outcome(passed: Column) -> Column:
    return F.when(passed, F.lit(PASSED)).otherwise(F.lit(FAILED))


def _rule_result(r: Rule, key_index: dict) -> tuple[Column, Column]:
    """(outcome, actual_value) of one rule over a profiled batch."""
    n = F.col("row_count")
    kind = r.rule_kind
    rid = r.rule_id
    if kind == "is_complete":
        a = F.col(f"complete_{rid}")
        actual = F.when(n > 0, a / n)
        return _passed_outcome(a == n), actual
    if kind == "is_unique":
        i = key_index[tuple(r.columns)]
        keys, singles = F.col(f"uq_keys_{i}"), F.col(f"uq_singles_{i}")
        actual = F.when(keys > 0, singles / keys)
        return _passed_outcome(singles == keys), actual
    if kind == "values_at_least":
        m = F.col(f"min_{rid}")
        ok = m.isNull() | (m >= F.lit(r.lower_bound)) if r.lower_bound is not None else F.lit(True)
        return _passed_outcome(ok), m.cast("double")
    if kind == "values_at_most":
        m = F.col(f"max_{rid}")
        ok = m.isNull() | (m <= F.lit(r.upper_bound)) if r.upper_bound is not None else F.lit(True)
        return _passed_outcome(ok), m.cast("double")
    if kind == "compliance":
        actual = F.when(n > 0, F.col(f"comply_{rid}") / n)
        return _passed_outcome(F.coalesce(actual > _param(r.threshold), F.lit(False))), actual
    if kind == "row_count_ratio":
        ratio = F.when((F.col("hist_n") >= MIN_HISTORY) & (F.col("hist_mean") != 0),
                       n / F.col("hist_mean"))
        if r.threshold is None:
            return F.lit(ANOMALY), ratio
        outcome = F.when(ratio.isNull() | (ratio > _param(r.threshold)), F.lit(PASSED)) \
                   .otherwise(F.lit(ANOMALY))
        return outcome, ratio
    if kind == "freshness":
        tested = F.col(f"fresh_{rid}")
        ok = F.lit(False)
        if r.max_age_hours is not None:
            ok = F.coalesce(at_or_after_age_limit(tested, F.col("checked_at"), r.max_age_hours),
                            F.lit(False))
        return _passed_outcome(ok), hours_between(F.col("checked_at"), tested)
    raise ValueError(f"rule {rid}: {kind} is not a check")


def evaluate(profile: DataFrame, rules: list[Rule], key_sets: list[tuple],
             history: DataFrame | None = None) -> DataFrame:
    """One outcome row per batch and enabled check rule of the batch's context."""
    checks = check_rules(rules)
    if history is None:
        history = volume_history(profile)
    if any(r.rule_kind == "row_count_ratio" for r in checks):
        profile = profile.join(history, "batch_id", "left")
    key_index = {keys: i for i, keys in enumerate(key_sets)}
    results = []
    for r in checks:
        outcome, actual = _rule_result(r, key_index)
        results.append(F.when(_applies(r), F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.rule_name).alias("rule_name"),
            F.lit(r.rule_kind).alias("rule_kind"),
            outcome.alias("outcome"),
            actual.cast("double").alias("actual_value"))))
    if not results:
        return profile.sparkSession.createDataFrame([], OUTCOME_SCHEMA)
    outcomes = F.filter(F.array(*results), lambda x: x.isNotNull())
    return profile.select("batch_id", F.inline(outcomes))


def evaluate_rules(rows: DataFrame, batches: DataFrame, rules: list[Rule]) -> DataFrame:
    """Outcomes of every enabled check rule for every batch of ``batches``."""
    profile, key_sets = batch_profile(rows, batches, check_rules(rules))
    return evaluate(profile, rules, key_sets)


def metric_history_rows(rows: DataFrame, batches: DataFrame, rules: list[Rule]) -> DataFrame:
    """Analyzer values per batch and metric rule: ``context, batch_id, metric, value``."""
    profile, _ = batch_profile(rows, batches, metric_rules(rules))
    return metric_values(profile, rules)


def metric_values(profile: DataFrame, rules: list[Rule]) -> DataFrame:
    """Analyzer values from a profile built with the metric rules."""
    metrics = metric_rules(rules)
    n = F.col("row_count")
    items = []
    for r in metrics:
        if r.rule_kind == "metric_completeness":
            value = F.when(n > 0, F.col(f"present_{r.rule_id}") / n)
        elif r.rule_kind == "metric_distinct_count":
            value = F.col(distinct_name(only_column(r)))
        else:
            value = F.col(f"metric_{r.rule_id}")
            if r.rule_kind == "metric_row_count":
                value = F.coalesce(value, F.lit(0.0))
        items.append(F.when(_applies(r), F.struct(
            F.lit(r.rule_name).alias("metric"), value.cast("double").alias("value"))))
    if not items:
        return profile.sparkSession.createDataFrame([], "context string, batch_id bigint, "
                                                        "metric string, value double")
    return profile.select("context", "batch_id",
                          F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))
