"""Check batches that arrive as deliveries of their own, so that a broken one fails alone.

A landing folder holds one folder ``batch_id=<id>`` per delivery. Every file's
schema is checked before any row is read. A delivery that lacks a declared column, or
carries it with another type, becomes a failed row with an alert and an incident;
all sound deliveries are checked and published together, in one scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas
from batchguard.functions.joins import cut_lineage
from batchguard.operators import rules as R
from batchguard.plans.workflow import ALERT_SCHEMA, Workflow
from batchguard.sources import tables, zones

BATCH = T.StructType([schemas.RAW_ORDERS["batch_id"]])

# Schemas are read by small jobs of their own; this many run at a time.
SCHEMA_READERS = 16

# Tasks hold files up to this size in memory to compare their layouts. The schema
# of a larger file is read on its own.
LAYOUT_BYTES = 32 << 20


def file_layouts(files: DataFrame) -> DataFrame:
    """``path`` and ``layout`` of Parquet files, given with their ``content``.

    The layout is all that Spark derives a schema from: the columns in the file's
    footer and the types that Spark noted there. A file without a readable footer
    has its path as its layout.
    """
    # A file ends with its footer, the footer's length (4 bytes, lowest first) and 4 more bytes.
    size = F.hex(F.expr("substring(content, -8, 4)"))
    size = F.conv(F.concat(*[F.substring(size, i, 2) for i in (7, 5, 3, 1)]), 16, 10).cast("bigint") + 8
    size = F.least(size, F.col("length")).cast("int")
    ends = files.select("path", F.col("content").substr(-size, size).alias("footer"))

    def layout(path: str, footer: bytes) -> str:
        try:
            found = pq.read_metadata(pa.BufferReader(footer))
        except (pa.ArrowInvalid, OSError):
            return path
        columns = repr(found.schema).split("\n", 1)[1]  # its first line is the object's address
        return columns + str((found.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata"))

    def layouts(batches):
        for pdf in batches:
            yield pdf[["path"]].assign(layout=[layout(p, bytes(f)) for p, f in zip(pdf.path, pdf.footer)])

    return ends.mapInPandas(layouts, "path string, layout string")


class DeliveryCheck(Workflow):
    """A check run over the deliveries of a landing folder."""

    zone_prefix = "deliveries/"

    def __init__(self, spark: SparkSession, data_dir: str, landing: str, **options):
        super().__init__(spark, data_dir, **options)
        self.landing = landing.rstrip("/")

    def read(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(self.landing) \
            .select(*schema.fieldNames())

    @cached_property
    def wrong_schemas(self) -> DataFrame:
        """``batch_id, reason`` of the deliveries with a broken file.

        Files of equal layout have equal schemas, so Spark reads one of each.
        """
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
            .option("recursiveFileLookup", True).load(self.landing)
        large = found.filter(F.col("length") > LAYOUT_BYTES).select("path", F.col("path").alias("layout"))
        files = cut_lineage(file_layouts(found.filter(F.col("length") <= LAYOUT_BYTES)).unionByName(large))

        def problem(file) -> tuple[str, str | None]:
            schema = T.StructType(self.spark.read.parquet(file.path).schema.fields + BATCH.fields)
            try:
                tables.check_declared(schema, schemas.RAW_ORDERS, "broken delivery")
            except tables.SchemaMismatch as mismatch:
                return file.layout, str(mismatch)
            return file.layout, None

        examples = files.groupBy("layout").agg(F.min("path").alias("path")).collect()
        with ThreadPoolExecutor(SCHEMA_READERS) as readers:
            wrong = [found for found in readers.map(problem, examples) if found[1]]
        wrong = self.spark.createDataFrame(wrong, "layout string, reason string")
        batch_id = F.regexp_extract("path", "batch_id=([0-9-]+)/[^/]*$", 1).cast("bigint")
        return cut_lineage(files.join(wrong, "layout").groupBy(batch_id.alias("batch_id")).agg(
            F.min("reason").alias("reason")))

    @cached_property
    def is_broken(self) -> Column:
        """Whether a row's delivery is broken; as a list of folders, so that Spark opens no others."""
        return F.col("batch_id").isin([r.batch_id for r in self.wrong_schemas.select("batch_id").collect()])

    @cached_property
    def failures(self) -> DataFrame:
        """``batch_id, reason, rows`` of the broken deliveries that hold rows.

        One broken file fails its delivery, whose rows are counted over all its files.
        """
        rows = self.read(BATCH).filter(self.is_broken)
        return cut_lineage(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).join(
            self.wrong_schemas, "batch_id").select("batch_id", "reason", "rows"))

    @cached_property
    def raw(self) -> DataFrame:
        """Rows of all sound deliveries."""
        return self.read(schemas.RAW_ORDERS).filter(~self.is_broken)

    @property
    def history(self) -> DataFrame:
        """Volume history in which failed deliveries count with all their rows."""
        counts = self.profile.join(self.failures, "batch_id", "left")
        return R.volume_history(counts.withColumn("row_count", F.coalesce("rows", "row_count")))

    def report_failures(self) -> None:
        """One alert and one incident per failed delivery; a rerun adds no second one."""
        failed = self.failures.join(self.load_batches, "batch_id")
        zones.write_run(failed.select(
            "batch_id", F.lit("alert").alias("route"), F.lit("critical").alias("channel"),
            F.lit("critical").alias("severity"), "reason"), self.zone("alerts"), small=True)
        key = F.concat_ws("|", "context", "batch_id", F.lit(self.run_id), "reason")
        self.merge_incidents(failed.select(
            F.concat(F.lit("load-"), F.substring(F.sha2(key, 256), 1, 24)).alias("incident_id"),
            F.lit(self.run_ts).cast("timestamp").alias("logged_at"), "context", "source", "batch_id",
            F.lit("FAILED").alias("outcome"), F.lit("alert").alias("route"),
            F.col("reason").alias("root_cause"), F.lit("critical").alias("severity"),
            F.lit(None).cast("string").alias("fix_type"), F.col("rows").alias("rows_before"),
            F.lit(None).cast("bigint").alias("rows_after")))

    def alerts_written(self) -> DataFrame:
        return zones.read_zone(self.spark, self.latest("alerts"), ALERT_SCHEMA)


def check_deliveries(spark: SparkSession, data_dir: str, landing: str) -> DataFrame:
    """Check every delivery below ``landing``; the batch and rule tables lie in ``data_dir``.

    One row per checked batch: whether its delivery failed and why, else its
    rule counts. Sound publishable batches are published.
    """
    run = DeliveryCheck(spark, data_dir, landing)
    run.report_failures()
    run.write_curated()
    failed = F.col("reason").isNotNull()
    return run.summary.join(run.failures, "batch_id", "left").select(
        "batch_id", failed.alias("job_failed"), "reason",
        *[F.when(~failed, F.col(c)).alias(c) for c in ("failed_rules", "anomalies_detected", "publishable")])
