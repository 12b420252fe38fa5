"""Diagnose, route and act on failing batches; the end-to-end workflow.

After the check, every batch needing diagnosis gets one diagnosis (its latest
archived model reply, or a deterministic stand-in), guarded and routed to
fix, quarantine or alert. Fix-routed batches get their repair plan
validated and applied, all batches in one job with one branch per distinct
plan; repaired batches are checked again. Quarantined batches are copied
with a manifest; every decision goes to an append-only incident log, and
batches needing a human to an alerts table. All decision tables have one
row per batch, so they are small next to the order rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas
from batchguard.functions.joins import cut_lineage, join_small, measured
from batchguard.operators import diagnosis as D
from batchguard.operators import policy as P
from batchguard.operators import repairs as RP
from batchguard.operators import rules as R
from batchguard.operators import summary as S
from batchguard.plans.checks import CheckRun
from batchguard.session import zone_root
from batchguard.sources import tables, zones

DEFAULT_RUN_ID = "run-2026-01-15"
DEFAULT_RUN_TS = datetime(2026, 1, 15, tzinfo=timezone.utc)

DIAGNOSIS_COLUMNS = ["batch_id", "reply_id", "root_cause", "severity", "recommended_action",
                     "confidence_score", "fix_type", "guardrail_applied", "parse_status", "route"]

QUARANTINE_SCHEMA = T.StructType(list(schemas.RAW_ORDERS.fields) + [
    T.StructField("quarantine_reason", T.StringType()),
    T.StructField("quarantine_timestamp", T.StringType()),
    T.StructField("failed_rules", T.LongType()),
    T.StructField("anomalies_detected", T.LongType())])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("original_path", T.StringType()),
    T.StructField("quarantine_path", T.StringType()),
    T.StructField("quarantine_timestamp", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("total_rules", T.LongType()),
    T.StructField("passed_rules", T.LongType()), T.StructField("failed_rules", T.LongType()),
    T.StructField("anomalies_detected", T.LongType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("route", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("reason", T.StringType())])

# Replies of a model client, with the request that each one answers.
MODEL_REPLY_SCHEMA = T.StructType([*schemas.DIAGNOSIS_REPLIES.fields,
                                   T.StructField("prompt", T.StringType())])

DECISION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("failed_rules", T.LongType()),
    T.StructField("anomalies_detected", T.LongType()), T.StructField("published", T.BooleanType()),
    T.StructField("route", T.StringType()), T.StructField("outcome", T.StringType())])

REMEDIATION_COLUMNS = ["batch_id", "fix_type", "valid_plan", "rows_before", "rows_after",
                       "cast_failures", "recheck_failed_rules", "success"]


def stamp(run_ts: datetime) -> str:
    """Run time as ``yyyyMMdd_HHmmss`` in UTC."""
    return run_ts.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


# ---- repair plans ---------------------------------------------------------

def validate_plans(plans: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``valid_plan`` and the plan with defaults filled (``p``).

    A plan is valid when its type is known, its options are known values and
    its columns exist with the right type: fills, sign repairs and outlier
    filters on a floating column; deduplication on existing key and order
    columns; casts of the text column units to int.
    """
    floating = RP.floating_columns(schema)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    names = schema.fieldNames()
    p = F.col("plan")
    ptype = p["type"]
    strategy = F.coalesce(p["strategy"], F.lit("mean"))
    action = F.coalesce(p["action"], F.lit("remove"))
    method = F.coalesce(p["method"], F.lit("iqr"))
    threshold = F.coalesce(p["threshold"], F.when(method == "zscore", F.lit(3.0)).otherwise(F.lit(1.5)))
    keep = F.coalesce(p["keep"], F.lit("first"))
    keys = F.coalesce(p["key_columns"], F.array().cast("array<string>"))
    order_by = F.when(F.size(F.coalesce(p["order_by"], F.array())) > 0, p["order_by"]) \
        .otherwise(F.array(F.lit("ingest_seq")))
    target = F.coalesce(F.lower(p["target_type"]), F.lit("int"))
    on_float = p["column"].isin(floating)
    all_known = F.forall(keys, lambda k: k.isin(names)) & F.forall(order_by, lambda k: k.isin(names))
    constant_ok = (strategy != "constant") | p["value"].try_cast("double").isNotNull()
    valid = (F.when(ptype == "fill_nulls", on_float & strategy.isin(*RP.FILL_STRATEGIES) & constant_ok)
             .when(ptype == "remove_negatives", on_float & action.isin(*RP.SIGN_ACTIONS))
             .when(ptype == "filter_outliers", on_float & method.isin(*RP.OUTLIER_METHODS) &
                   (threshold > 0))
             .when(ptype == "deduplicate", all_known & keep.isin("first", "last"))
             .when(ptype == "type_cast", (p["column"] == "units") & F.lit("units" in texts) & target.isin("int", "integer"))
             .otherwise(F.lit(False)))
    valid = F.coalesce(valid & ~F.coalesce(p["malformed"], F.lit(False)), F.lit(False))
    shape = F.struct(
        ptype.alias("type"),
        F.when(ptype != "deduplicate", p["column"]).alias("column"),
        F.when(ptype == "fill_nulls", strategy).alias("strategy"),
        F.when(ptype == "remove_negatives", action).alias("action"),
        F.when(ptype == "filter_outliers", method).alias("method"),
        F.when(ptype == "deduplicate", F.array_sort(F.array_distinct(keys))).alias("key_columns"),
        F.when(ptype == "deduplicate", keep).alias("keep"),
        F.when(ptype == "deduplicate", order_by).alias("order_by"))
    # The shape holds only names and options from closed sets, so the number
    # of shapes is bounded by the schema; free numbers (k, a constant) stay
    # per-batch columns.
    return plans.withColumns({
        "valid_plan": valid, "p": F.when(valid, shape),
        "p_threshold": F.when(valid & (ptype == "filter_outliers"), threshold),
        "p_value": F.when(valid & (ptype == "fill_nulls") & (strategy == "constant"),
                          p["value"].try_cast("double"))})


def repair_for(rows: DataFrame, shape) -> DataFrame:
    """Apply one validated plan shape to the rows of its batches; the rows
    carry their batch's ``_threshold`` and ``_value``."""
    kind = shape["type"]
    if kind == "fill_nulls":
        return RP.fill_nulls(rows, shape["column"], shape["strategy"], value=F.col("_value"),
                             exact=True)
    if kind == "remove_negatives":
        return RP.fix_negatives(rows, shape["column"], shape["action"])
    if kind == "filter_outliers":
        return RP.filter_outliers(rows, shape["column"], shape["method"], F.col("_threshold"),
                                  exact=True)
    if kind == "deduplicate":
        return RP.deduplicate(rows, list(shape["key_columns"] or []), keep=shape["keep"],
                              order_by=tuple(shape["order_by"]))
    raise ValueError(f"no repair for plan type {kind!r}")


def answered(prompts: DataFrame, model) -> DataFrame:
    """``batch_id`` and the model's ``reply_text`` to each prompt, asked for inside tasks."""
    def ask(batches):
        for pdf in batches:
            yield pdf[["batch_id"]].assign(reply_text=model(pdf["prompt"]).astype(object))

    return prompts.select("batch_id", "prompt").mapInPandas(ask, "batch_id bigint, reply_text string")


class Workflow(CheckRun):
    """One run of the workflow over a dataset: check, diagnose, act, log."""

    def __init__(self, spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                 run_ts: datetime = DEFAULT_RUN_TS, offline_fallback: bool = False,
                 max_failed_ratio: float = P.MAX_FAILED_RATIO,
                 min_confidence: float = P.MIN_CONFIDENCE):
        super().__init__(spark, data_dir)
        if offline_fallback:
            # The full pipeline is its own deployment with its own zones.
            self.zone_prefix = "pipeline/"
        self.run_id = run_id
        self.run_ts = run_ts
        self.offline_fallback = offline_fallback
        self.max_failed_ratio = max_failed_ratio
        self.min_confidence = min_confidence

    # ---- diagnosis ------------------------------------------------------
    @cached_property
    def replies(self) -> DataFrame:
        return tables.read_diagnosis_replies(self.spark, self.data_dir)

    @cached_property
    def parsed_replies(self) -> DataFrame:
        return D.parse_replies(self.replies)

    @property
    def model_reply_store(self) -> str:
        """Where all runs keep the replies of model clients."""
        return f"{zone_root(self.spark, self.data_dir)}/model_replies"

    def model_replies(self) -> DataFrame:
        return zones.read_zone(self.spark, self.model_reply_store, MODEL_REPLY_SCHEMA)

    def ask_model(self, prompts: DataFrame, model) -> DataFrame:
        """Replies of ``model`` to the prompts (one a batch), each asked for only once.

        A new reply is stored as the batch's next attempt, so that later runs
        diagnose the batch by it.
        """
        name, stored = getattr(model, "__name__", "model"), self.model_replies()
        answered = stored.filter(F.col("model_name") == name).select("batch_id", "prompt")
        earlier = self.replies.select("batch_id", "attempt").unionByName(
            stored.select("batch_id", "attempt")).groupBy("batch_id").agg(F.max("attempt").alias("_last"))
        new = prompts.join(answered, ["batch_id", "prompt"], "left_anti").join(
            earlier, "batch_id", "left").select(
            F.xxhash64("batch_id", "prompt", F.lit(name)).alias("reply_id"), "batch_id",
            (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt"),
            F.current_timestamp().alias("requested_at"), F.lit(name).alias("model_name"), "prompt")

        def ask(batches):
            for pdf in batches:
                yield pdf.assign(reply_text=model(pdf["prompt"]).astype(object))[
                    MODEL_REPLY_SCHEMA.fieldNames()]

        new.mapInPandas(ask, MODEL_REPLY_SCHEMA).write.mode("append").parquet(self.model_reply_store)
        return self.model_replies().filter(F.col("model_name") == name).join(
            prompts, ["batch_id", "prompt"], "left_semi")

    def archive_replies(self, model=None) -> DataFrame:
        """The reply archive, after a first reply for every batch that needs one and has none.

        New replies are stored before they are returned, and a batch with any
        reply, even an empty one, is never asked for again. Without a model the
        stand-in answers. An id is the batch's place after the largest id so far.
        """
        path = f"{zone_root(self.spark, self.data_dir)}/reply_archive"
        columns = schemas.DIAGNOSIS_REPLIES.fieldNames()

        def archive() -> DataFrame:
            return self.replies.select(*columns).unionByName(
                zones.read_zone(self.spark, path, schemas.DIAGNOSIS_REPLIES))

        needing = self.summary.filter("needs_diagnosis").select("batch_id")
        new = cut_lineage(needing.join(archive().select("batch_id"), "batch_id", "left_anti"))
        if not new.isEmpty():
            last = archive().agg(F.coalesce(F.max("reply_id"), F.lit(0))).first()[0]
            first = new.agg(F.min("batch_id")).first()[0]
            if model is None:
                answers, name = self.offline.select("batch_id", "reply_text"), "stand-in"
            else:
                prompts = D.diagnosis_prompts(self.summary_records.join(new, "batch_id", "left_semi"))
                answers, name = answered(prompts, model), getattr(model, "__name__", "model")
            new.join(answers, "batch_id").select(
                (F.col("batch_id") - first + last + 1).alias("reply_id"), "batch_id",
                F.lit(1).alias("attempt"), F.lit(self.run_ts).cast("timestamp").alias("requested_at"),
                F.lit(name).alias("model_name"), "reply_text").write.mode("append").parquet(path)
        return archive()

    @cached_property
    def rule_columns(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(r.rule_id, list(r.columns)) for r in self.rules], "rule_id bigint, columns array<string>")

    @cached_property
    def offline(self) -> DataFrame:
        needing = self.summary.filter("needs_diagnosis").select("batch_id")
        issues = S.rule_issues(self.outcomes).join(needing, "batch_id", "left_semi")
        return D.offline_diagnosis(issues, self.rule_columns)

    def guard(self, chosen: DataFrame, max_failed_ratio: float, min_confidence: float) -> DataFrame:
        counted = P.with_batch_counts(chosen, self.summary)
        return P.apply_guardrails(counted, max_failed_ratio, min_confidence)

    @cached_property
    def chosen_replies(self) -> DataFrame:
        """Latest parsed reply of each batch needing diagnosis (plus, with the
        offline fallback, a stand-in reply for batches without one)."""
        needing = self.summary.filter("needs_diagnosis").select("batch_id")
        columns = schemas.DIAGNOSIS_REPLIES.fieldNames()
        replies = self.replies.select(*columns).unionByName(self.model_replies().select(*columns))
        chosen = D.latest_replies(D.parse_replies(replies)).join(needing, "batch_id", "left_semi")
        if self.offline_fallback:
            missing = self.offline.join(chosen.select("batch_id"), "batch_id", "left_anti")
            stand_in = missing.select(
                F.lit(None).cast("bigint").alias("reply_id"), "batch_id",
                F.lit(0).alias("attempt"), F.lit(None).cast("timestamp").alias("requested_at"),
                F.lit("offline").alias("model_name"), "reply_text")
            chosen = chosen.unionByName(D.parse_replies(stand_in))
        return chosen

    @cached_property
    def diagnoses(self) -> DataFrame:
        """One guarded, routed diagnosis per batch; checkpointed (small)."""
        guarded = self.guard(self.chosen_replies, self.max_failed_ratio, self.min_confidence)
        return cut_lineage(guarded.select(*DIAGNOSIS_COLUMNS, "json_text"))

    # ---- fixes ------------------------------------------------------------
    @cached_property
    def plans(self) -> DataFrame:
        """Fix-routed batches with their validated plan (small, one row per batch)."""
        fix = self.diagnoses.filter(F.col("route") == "fix")
        plans = fix.select("batch_id", "fix_type", D.fix_plan(F.col("json_text")).alias("plan"))
        plans, _ = measured(validate_plans(plans, self.raw.schema))
        return plans

    @cached_property
    def plan_shapes(self) -> list:
        """Distinct valid plan shapes; their number is bounded by the closed set
        of repair types, options and columns, not by the data."""
        return [r["p"] for r in self.plans.filter("valid_plan").select("p").distinct().collect()]

    def write_plan_report(self) -> None:
        """Record the plan check of every fix-routed batch, valid or not."""
        report = self.plans.select("batch_id", "fix_type", "valid_plan",
                                   F.to_json("plan").alias("plan"))
        zones.write_run(report, self.zone("plans"), ["batch_id"], small=True)

    @cached_property
    def fix_batch_rows(self) -> DataFrame:
        """Rows of all batches with a valid plan, read in ONE scan of the order
        rows and checkpointed, so each plan branch reads only this subset."""
        valid = self.plans.filter("valid_plan").select("batch_id", F.col("p.type").alias("_type"))
        rows = self.batch_rows(valid).select(*schemas.RAW_COLUMNS)
        return cut_lineage(rows)

    def fixed_rows(self) -> DataFrame:
        """Repaired rows of every batch with a valid plan, one branch per plan shape."""
        parts = []
        for shape in self.plan_shapes:
            if shape["type"] == "type_cast":
                continue
            batches = self.plans.filter(F.col("p").eqNullSafe(_shape_literal(shape))).select(
                "batch_id", F.col("p_threshold").alias("_threshold"), F.col("p_value").alias("_value"))
            rows = join_small(self.fix_batch_rows, batches, "batch_id", "inner", rows=self.batch_count)
            parts.append(repair_for(rows, shape).select(*schemas.RAW_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], schemas.RAW_ORDERS)
        return reduce(DataFrame.unionByName, parts)

    def cast_rows(self) -> DataFrame:
        casts = self.plans.filter(F.col("valid_plan") & (F.col("p.type") == "type_cast"))
        rows = join_small(self.fix_batch_rows, casts.select("batch_id"), "batch_id", "left_semi",
                          rows=self.batch_count)
        return RP.cast_plain_int(rows, "units")

    def write_remediated(self) -> None:
        path, cast_path = self.zone("remediated"), self.zone("remediated_cast")
        zones.refuse_overlap(path, self.data_dir)
        # Repairs shuffle rows; bring each batch's together, so that it is a few files.
        zones.write_run(self.fixed_rows().hint("rebalance", "batch_id"), path, ["batch_id"])
        zones.write_run(self.cast_rows(), cast_path, ["batch_id"])

    def remediated_rows(self) -> DataFrame:
        fix = self.plans.filter("valid_plan").select("batch_id")
        back = zones.read_zone(self.spark, self.zone("remediated"), schemas.RAW_ORDERS)
        return back.join(fix, "batch_id", "left_semi")

    def remediated_casts(self) -> DataFrame:
        schema = T.StructType([T.StructField(f.name, T.IntegerType() if f.name == "units" else f.dataType)
                               for f in schemas.RAW_ORDERS.fields] +
                              [T.StructField("cast_failed", T.BooleanType())])
        fix = self.plans.filter("valid_plan").select("batch_id")
        back = zones.read_zone(self.spark, self.zone("remediated_cast"), schema)
        return back.join(fix, "batch_id", "left_semi")

    def recheck(self, rows: DataFrame) -> DataFrame:
        """Rules again over repaired rows; volume history stays the original counts."""
        batches = self.batches.join(self.plans.filter("valid_plan").select("batch_id"),
                                    "batch_id", "left_semi")
        profile, key_sets = R.batch_profile(rows, batches, R.check_rules(self.rules))
        return R.evaluate(profile, self.rules, key_sets, history=self.history)

    @cached_property
    def recheck_outcomes(self) -> DataFrame:
        casts = self.remediated_casts().drop("cast_failed").withColumn("units", F.col("units").cast("string"))
        rows = self.remediated_rows().unionByName(casts.select(*schemas.RAW_COLUMNS))
        return cut_lineage(self.recheck(rows))

    @cached_property
    def remediation(self) -> DataFrame:
        """One report row per fix-routed batch (repairs must be written first)."""
        after = self.remediated_rows().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_after"))
        casts = self.remediated_casts().groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("_cast_after"), F.count_if("cast_failed").alias("_cast_fail"))
        failed = self.recheck_outcomes.groupBy("batch_id").agg(
            F.count_if(F.col("outcome") == R.FAILED).alias("_recheck"))
        before = self.profile.select("batch_id", F.col("row_count").alias("rows_before"))
        out = (self.plans.select("batch_id", "fix_type", "valid_plan", "p")
               .join(before, "batch_id", "left").join(after, "batch_id", "left")
               .join(casts, "batch_id", "left").join(failed, "batch_id", "left"))
        is_cast = F.col("p.type") == "type_cast"
        rows_after = (F.when(~F.col("valid_plan"), F.col("rows_before"))
                      .when(is_cast, F.coalesce("_cast_after", F.lit(0)))
                      .otherwise(F.coalesce("_after", F.lit(0))))
        recheck = F.when(F.col("valid_plan"), F.coalesce("_recheck", F.lit(0)))
        report = out.select(
            "batch_id", "fix_type", "valid_plan", "rows_before", rows_after.cast("bigint").alias("rows_after"),
            F.when(F.col("valid_plan") & is_cast, F.coalesce("_cast_fail", F.lit(0)))
             .otherwise(F.lit(0)).cast("bigint").alias("cast_failures"),
            recheck.cast("bigint").alias("recheck_failed_rules"),
            (F.col("valid_plan") & F.coalesce(recheck == 0, F.lit(False))).alias("success"))
        return cut_lineage(report)

    # ---- quarantine ---------------------------------------------------------
    def quarantine_rows(self) -> DataFrame:
        q = self.diagnoses.filter(F.col("route") == "quarantine").select("batch_id", "root_cause")
        q = q.join(self.summary.select("batch_id", "failed_rules", "anomalies_detected"), "batch_id")
        q, n = measured(q)
        rows = join_small(self.raw.select(*schemas.RAW_COLUMNS), q, "batch_id", "inner", rows=n)
        return rows.select(
            *schemas.RAW_COLUMNS,
            F.coalesce("root_cause", F.lit("Unknown")).alias("quarantine_reason"),
            F.lit(stamp(self.run_ts)).alias("quarantine_timestamp"),
            "failed_rules", "anomalies_detected")

    def quarantine_path(self, batch_id: F.Column) -> F.Column:
        return F.concat(F.lit(self.zone("quarantine") + "/quarantine_timestamp=" + stamp(self.run_ts)
                              + "/batch_id="), batch_id.cast("string"))

    def write_quarantine(self) -> None:
        path = self.zone("quarantine")
        zones.refuse_overlap(path, self.data_dir)
        zones.write_run(self.quarantine_rows(), path, ["quarantine_timestamp", "batch_id"])
        zones.write_run(self.manifest(), self.zone("manifests"), ["batch_id"], fmt="json",
                                   options={"ignoreNullFields": "false"}, small=True)

    def read_quarantine(self) -> DataFrame:
        back = zones.read_zone(self.spark, self.zone("quarantine"), QUARANTINE_SCHEMA)
        q = self.diagnoses.filter(F.col("route") == "quarantine").select("batch_id")
        return back.filter(F.col("quarantine_timestamp") == stamp(self.run_ts)) \
            .join(q, "batch_id", "left_semi")

    def manifest(self) -> DataFrame:
        q = self.diagnoses.filter(F.col("route") == "quarantine")
        q = q.join(self.summary.select("batch_id", "total_rules", "passed_rules", "failed_rules",
                                       "anomalies_detected"), "batch_id", "left")
        q = q.join(self.load_batches.select("batch_id", "input_path"), "batch_id", "left")
        return q.select(
            "batch_id", F.col("input_path").alias("original_path"),
            self.quarantine_path(F.col("batch_id")).alias("quarantine_path"),
            F.lit(stamp(self.run_ts)).alias("quarantine_timestamp"),
            F.coalesce("root_cause", F.lit("Unknown")).alias("reason"),
            F.coalesce("severity", F.lit("unknown")).alias("severity"),
            "total_rules", "passed_rules", "failed_rules", "anomalies_detected")

    def read_manifests(self) -> DataFrame:
        back = zones.read_zone(self.spark, self.zone("manifests"), MANIFEST_SCHEMA, fmt="json")
        q = self.diagnoses.filter(F.col("route") == "quarantine").select("batch_id")
        return back.join(q, "batch_id", "left_semi")

    # ---- alerts and incidents --------------------------------------------------
    def alerts(self, remediation: DataFrame | None) -> DataFrame:
        d = self.diagnoses
        if remediation is not None:
            d = d.join(remediation.select("batch_id", "success"), "batch_id", "left")
        else:
            d = d.withColumn("success", F.lit(None).cast("boolean"))
        failed_fix = (F.col("route") == "fix") & ~F.coalesce("success", F.lit(False))
        need = F.col("route").isin("alert", "quarantine") | failed_fix
        reason = F.when(failed_fix, F.lit("Remediation failed")) \
            .otherwise(F.coalesce("guardrail_applied", "root_cause"))
        return d.filter(need).select(
            "batch_id", "route",
            F.when(F.col("severity") == "critical", F.lit("critical")).otherwise(F.lit("normal"))
             .alias("channel"), "severity", reason.alias("reason"))

    def write_alerts(self, remediation: DataFrame | None) -> DataFrame:
        """Write all alerts of this run and read them back.

        Every job writes the full list, so the newest one is the list that counts.
        """
        zones.write_run(self.alerts(remediation), self.zone("alerts"), small=True)
        return zones.read_zone(self.spark, self.zone("alerts"), ALERT_SCHEMA)

    def incident_rows(self, remediation: DataFrame | None) -> DataFrame:
        d = self.diagnoses.join(self.load_batches.select("batch_id", "context", "source"), "batch_id", "left")
        d = d.join(self.profile.select("batch_id", "row_count"), "batch_id", "left")
        if remediation is not None:
            d = d.join(remediation.select("batch_id", "success", F.col("rows_before").alias("_rb"),
                                          F.col("rows_after").alias("_ra")), "batch_id", "left")
        else:
            d = (d.withColumn("success", F.lit(None).cast("boolean"))
                 .withColumn("_rb", F.lit(None).cast("bigint")).withColumn("_ra", F.lit(None).cast("bigint")))
        is_fix = F.col("route") == "fix"
        outcome = (F.when(is_fix & F.coalesce("success", F.lit(False)), F.lit("SUCCESS"))
                   .when(is_fix, F.lit("FAILED"))
                   .when(F.col("route") == "quarantine", F.lit("QUARANTINED"))
                   .otherwise(F.lit("ALERTED")))
        key = F.concat_ws("|", F.col("context"), F.col("batch_id").cast("string"), F.lit(self.run_id))
        incident_id = F.concat(F.lit("inc-"), F.substring(F.sha2(key, 256), 1, 24))
        return d.select(
            incident_id.alias("incident_id"), F.lit(self.run_ts).cast("timestamp").alias("logged_at"),
            "context", "source", "batch_id", outcome.alias("outcome"), "route", "root_cause",
            "severity", F.when(is_fix, F.col("fix_type")).alias("fix_type"),
            F.when(is_fix & F.col("_rb").isNotNull(), F.col("_rb"))
             .otherwise(F.col("row_count")).cast("bigint").alias("rows_before"),
            F.when(is_fix, F.col("_ra")).cast("bigint").alias("rows_after"))

    @property
    def incident_log(self) -> str:
        """Where all runs append their incidents."""
        return f"{zone_root(self.spark, self.data_dir)}/{self.zone_prefix}incidents"

    def merge_incidents(self, new_rows: DataFrame) -> DataFrame:
        """Append rows whose incident_id is not yet logged; return the whole log.

        The log is the past incidents as they are now, followed by the rows that
        runs have added. Rows already logged (by id) are never added again, so
        reruns add nothing.
        """
        path = self.incident_log
        past = tables.read_past_incidents(self.spark, self.data_dir).select(
            *schemas.INCIDENTS.fieldNames())
        log = past.unionByName(self.logged_incidents())
        fresh = new_rows.join(log.select("incident_id").distinct(), "incident_id", "left_anti")
        fresh = cut_lineage(fresh)
        if not fresh.isEmpty():
            fresh.select(*schemas.INCIDENTS.fieldNames()).write.mode("append").parquet(path)
        return past.unionByName(self.logged_incidents())

    def logged_incidents(self) -> DataFrame:
        """Incidents that runs have appended to the past ones."""
        return zones.read_zone(self.spark, self.incident_log, schemas.INCIDENTS)

    def log_job_error(self, error: Exception) -> None:
        """Record a job-level failure as an alert and in the incident log (then the caller re-raises)."""
        cause = f"Job error: {type(error).__name__}: {error}"
        key = f"{self.run_id}|{cause}"
        row = self.spark.createDataFrame([(None, None, None, "FAILED", "alert",
                                           cause)],
                                         "context string, source string, batch_id bigint, outcome string, "
                                         "route string, root_cause string")
        row = row.select(
            F.concat(F.lit("inc-"), F.substring(F.sha2(F.lit(key), 256), 1, 24)).alias("incident_id"),
            F.lit(self.run_ts).cast("timestamp").alias("logged_at"), "context", "source", "batch_id",
            "outcome", "route", "root_cause", F.lit("critical").alias("severity"),
            F.lit(None).cast("string").alias("fix_type"), F.lit(None).cast("bigint").alias("rows_before"),
            F.lit(None).cast("bigint").alias("rows_after"))
        alert = row.select("batch_id", "route", F.lit("critical").alias("channel"), "severity",
                           F.col("root_cause").alias("reason"))
        # Apart from the alerts about batches, which this run may not have found.
        zones.write_run(alert, self.zone("job_alerts"), small=True)
        self.merge_incidents(row)

    # ---- the whole workflow ------------------------------------------------------
    def decisions(self, remediation: DataFrame) -> DataFrame:
        """Route and outcome of every checked batch, as ``DECISION_SCHEMA`` has them."""
        d = self.diagnoses.join(remediation.select("batch_id", "success"), "batch_id", "left")
        s = self.summary.join(d.select("batch_id", "route", "success"), "batch_id", "left")
        clean, fix = ~F.col("needs_diagnosis"), F.col("route") == "fix"
        outcome = (F.when(clean, F.lit("CURATED"))
                   .when(fix & F.coalesce("success", F.lit(False)), F.lit("SUCCESS"))
                   .when(fix, F.lit("FAILED"))
                   .when(F.col("route") == "quarantine", F.lit("QUARANTINED"))
                   .otherwise(F.lit("ALERTED")))
        return s.select("batch_id", "failed_rules", "anomalies_detected",
                        F.col("publishable").alias("published"),
                        F.when(clean, F.lit("publish")).otherwise(F.col("route")).alias("route"),
                        outcome.alias("outcome"))

    def act(self) -> DataFrame:
        """Check, publish, repair, quarantine, alert and log; returns the decisions.

        The decisions are written last: a run whose decisions are there is complete.
        A job error is logged, then raised.
        """
        try:
            self.write_outcomes()
            self.write_metrics()
            self.write_summary()
            self.write_curated()
            self.write_remediated()
            remediation = self.remediation
            self.write_quarantine()
            self.write_alerts(remediation)
            incidents = cut_lineage(self.incident_rows(remediation))
            zones.write_run(incidents, self.zone("run_incidents"), small=True)
            self.merge_incidents(incidents)
            zones.write_run(self.decisions(remediation), self.zone("decisions"), small=True)
        except Exception as error:
            self.log_job_error(error)
            raise
        return zones.read_zone(self.spark, self.zone("decisions"), DECISION_SCHEMA)


def _shape_literal(shape) -> F.Column:
    """A Column equal to a collected plan-shape Row."""
    d = shape.asDict(recursive=True)

    def text(name):
        return F.lit(d[name]).cast("string").alias(name)

    def names(name):
        value = F.array(*[F.lit(k) for k in d[name]]) if d[name] is not None else F.lit(None)
        return value.cast("array<string>").alias(name)

    return F.struct(text("type"), text("column"), text("strategy"), text("action"),
                    text("method"), names("key_columns"), text("keep"), names("order_by"))
