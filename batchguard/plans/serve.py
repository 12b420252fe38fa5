"""What the workflow leaves for others to read: served orders, repair report, batch status.

Serving and the repair report take the workflow's decisions and repairs, without
its quarantine copies, alerts and incidents. The batch status needs the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas
from batchguard.functions.columns import is_floating
from batchguard.functions.joins import cut_lineage, join_small
from batchguard.operators import incidents as I
from batchguard.plans.workflow import DECISION_SCHEMA, Workflow
from batchguard.sources import tables, zones
from batchguard.sources.batch_store import content_versions

FIX_TYPES = ("fill_nulls", "remove_negatives", "deduplicate", "filter_outliers", "type_cast")

REPORT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("success", T.BooleanType()),
    T.StructField("fix_type", T.StringType()), T.StructField("details", T.StringType()),
    T.StructField("fixed_data_path", T.StringType()), T.StructField("rows_removed", T.LongType()),
    T.StructField("values_changed", T.LongType()), T.StructField("error", T.StringType())])

STATUS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("context", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("published", T.BooleanType()),
    T.StructField("route", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("incident_id", T.StringType()), T.StructField("incident_at", T.TimestampType()),
    T.StructField("root_cause", T.StringType())])


# ---- served orders ---------------------------------------------------------------

def repaired_rows(run: Workflow) -> DataFrame:
    """Rows of all repaired batches as the run wrote them; cast units are text again."""
    casts = run.remediated_casts().withColumn("units", F.col("units").cast("string"))
    return run.remediated_rows().select(*schemas.RAW_COLUMNS).unionByName(
        casts.select(*schemas.RAW_COLUMNS))


def publish_served(run: Workflow, decisions: DataFrame) -> None:
    """Make the served table hold every batch in the version that readers should see.

    Published batches lie in the store already, so only their entries are
    copied. A repaired version is known by the batch's landed rows and its plan:
    if neither has changed, the rows written earlier stay.
    """
    repaired = (F.col("route") == "fix") & (F.col("outcome") == "SUCCESS")
    as_landed = decisions.filter(~repaired & F.col("published") & (F.col("route") != "quarantine"))
    landed = run.store.entries("curated").select("batch_id", "zone", "version").join(
        as_landed.select("batch_id"), "batch_id", "left_semi")
    plans = run.plans.join(decisions.filter(repaired).select("batch_id"), "batch_id", "left_semi") \
        .select("batch_id", F.md5(F.to_json(F.struct("p", "p_threshold", "p_value"))).alias("plan"))
    fixed = content_versions(run.fix_batch_rows).join(plans, "batch_id").select(
        "batch_id", F.lit("remediated").alias("zone"),
        F.concat_ws("-", "version", "plan").alias("version"))
    run.store.publish("served", landed.unionByName(fixed),
                      repaired_rows(run).withColumn("zone", F.lit("remediated")),
                      run.snapshot.removeprefix("run="))


def serve_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one orders table for downstream readers: published batches as landed,
    successfully repaired ones in their repaired version, and no others."""
    run = Workflow(spark, data_dir, offline_fallback=True)
    run.write_curated()
    run.write_remediated()
    publish_served(run, cut_lineage(run.decisions(run.remediation)))
    return run.store.read("served")


# ---- repair report -----------------------------------------------------------------

def changed_values(before: DataFrame, after: DataFrame, plans: DataFrame) -> DataFrame:
    """``batch_id`` and ``changed``: kept rows whose repaired column has another value.

    A repair never changes one value twice, so each changed row adds one to the
    occurrences of its new value. Counting values instead of matching rows also
    holds for repeated rows, which nothing tells apart.
    """
    names = [f.name for f in before.schema.fields if is_floating(f.dataType)]
    value = F.coalesce(*[F.when(F.col("_column") == name, F.col(name)) for name in names])
    columns = plans.select("batch_id", F.col("p.column").alias("_column")).filter(F.col("_column").isin(names))
    sides = before.select("batch_id", *names, F.lit(-1).alias("_side")).unionByName(
        after.select("batch_id", *names, F.lit(1).alias("_side")))
    balance = join_small(sides, columns, "batch_id").groupBy("batch_id", value.alias("_value")).agg(
        F.sum("_side").alias("_more"))
    return balance.groupBy("batch_id").agg(F.sum(F.greatest("_more", F.lit(0))).alias("changed"))


def repair_details(plan: F.Column) -> F.Column:
    """What a valid plan did, in words, with the defaults that repairs use."""
    def option(name: str, default: str) -> F.Column:
        return F.coalesce(plan[name], F.lit(default))

    kind, column = plan["type"], plan["column"]
    return (F.when(kind == "fill_nulls", F.format_string(
                "Filled nulls in %s using %s strategy", column, option("strategy", "mean")))
            .when(kind == "remove_negatives", F.format_string(
                "Applied %s to negative values in %s", option("action", "remove"), column))
            .when(kind == "deduplicate", F.format_string(
                "Removed duplicates keeping %s occurrence", option("keep", "first")))
            .when(kind == "filter_outliers", F.format_string(
                "Filtered outliers in %s using %s method", column, option("method", "iqr")))
            .when(kind == "type_cast", F.format_string(
                "Cast %s to %s", column, option("target_type", "int"))))


def remediation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per automatic repair: what was done, how much data it
    changed, and the folder with the repaired rows. The report is stored."""
    run = Workflow(spark, data_dir, offline_fallback=True)
    run.write_remediated()
    changed = changed_values(run.fix_batch_rows, run.remediated_rows(), run.plans)
    report = run.remediation.select("batch_id", "success", "rows_before", "rows_after", "cast_failures") \
        .join(run.plans.select("batch_id", "fix_type", "valid_plan", "plan"), "batch_id") \
        .join(changed, "batch_id", "left")
    valid, known = F.col("valid_plan"), F.coalesce(F.col("fix_type").isin(*FIX_TYPES), F.lit(False))
    folder = F.when(F.col("fix_type") == "type_cast", F.lit(run.zone("remediated_cast"))) \
        .otherwise(F.lit(run.zone("remediated")))
    report = cut_lineage(report.select(
        "batch_id", "success", F.when(known, F.col("fix_type")).otherwise(F.lit("unknown")).alias("fix_type"),
        F.when(valid, repair_details(F.col("plan"))).alias("details"),
        F.when(valid, F.concat(folder, F.lit("/batch_id="), F.col("batch_id"))).alias("fixed_data_path"),
        F.when(valid, F.col("rows_before") - F.col("rows_after")).otherwise(0).cast("long").alias("rows_removed"),
        F.when(valid, F.coalesce("changed", F.lit(0)) + F.col("cast_failures")).otherwise(0)
         .cast("long").alias("values_changed"),
        F.when(~known, F.lit("Unknown fix type specified"))
         .when(~valid, F.concat(F.lit("Invalid options or columns for "), F.col("fix_type"))).alias("error"),
        "rows_after"))
    # Repairs write no folder for a batch that has no rows left.
    empty = report.filter("fixed_data_path IS NOT NULL AND rows_after = 0").select("fixed_data_path")
    zones.make_folders(spark, [r[0] for r in empty.toLocalIterator()])
    zones.write_run(report.drop("rows_after"), run.zone("repair_report"), small=True)
    return zones.read_zone(spark, run.zone("repair_report"), REPORT_SCHEMA)


# ---- batch status ---------------------------------------------------------------------

def current_status(run: Workflow) -> DataFrame:
    """Status of every batch from the newest complete workflow run and the incident log.

    The log keeps what earlier runs decided. Incidents of the run itself come
    from its own list, as the log does not replace one that a run with the same
    id has written before.
    """
    decided = run.latest("decisions")
    own = decided.replace(run.zone_path("decisions"), run.zone_path("run_incidents"))
    own = zones.read_zone(run.spark, own, schemas.INCIDENTS)
    past = tables.read_past_incidents(run.spark, run.data_dir).select(*schemas.INCIDENTS.fieldNames())
    earlier = run.logged_incidents().filter(F.col("logged_at") != F.lit(run.run_ts))
    log = past.unionByName(earlier).unionByName(own).filter("batch_id IS NOT NULL")
    latest = I.latest_per_batch(log).select(
        "batch_id", "incident_id", F.col("logged_at").alias("incident_at"), "root_cause", "status",
        *[F.col(c).alias(f"_{c}") for c in ("context", "source", "route")])
    decisions = zones.read_zone(run.spark, decided, DECISION_SCHEMA).withColumn("_checked", F.lit(True))
    facts = run.load_batches.select("batch_id", "context", "source")
    both = facts.join(latest, "batch_id", "full").join(decisions, "batch_id", "left")
    checked = F.col("_checked").isNotNull()
    return both.select(
        "batch_id", F.coalesce("context", "_context").alias("context"),
        F.coalesce("source", "_source").alias("source"),
        F.coalesce("published", F.lit(False)).alias("published"),
        F.when(checked, F.col("route")).otherwise(F.col("_route")).alias("route"),
        F.when(checked, F.col("outcome")).otherwise(F.col("status")).alias("outcome"),
        "incident_id", "incident_at", "root_cause")


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every batch stands, in one table that each run replaces as a whole."""
    run = Workflow(spark, data_dir, offline_fallback=True)
    run.act()
    zones.write_run(current_status(run), run.zone("status"), small=True)
    return zones.read_zone(spark, run.latest("status"), STATUS_SCHEMA)
