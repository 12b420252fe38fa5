"""Order rows kept by batch, each version of a batch written only once.

A store holds the rows of batches in folders ``rows/run=<run>/zone=<zone>/
batch_id=<id>`` and, for every published table, small lists that name the folder
of each of its batches (``tables/<name>/run=<run>``). Publishing a table writes
the rows of new and changed batches, then its whole new list. So a rerun costs
what has changed, a batch that is no longer published is gone with the next
list, and tables that share a batch share its rows.

Readers take the newest complete list. A run that breaks off leaves rows that
no list names. Rows are never changed in place, so a reader keeps its version
while the next one is written. Folders that no current list names can be removed
when nobody reads them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard import schemas
from batchguard.functions.joins import cut_lineage, join_small
from batchguard.sources import zones

ENTRY = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("zone", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("run", T.StringType())])

STORED_ROWS = T.StructType([*schemas.RAW_ORDERS.fields, T.StructField("zone", T.StringType()),
                            T.StructField("run", T.StringType())])


def content_versions(rows: DataFrame) -> DataFrame:
    """``batch_id`` and ``version``, a checksum of the batch's rows in any order.

    Repeated rows count each time. Whether a value is null enters the checksum
    too, so that a value which moves to another column changes it.
    """
    columns = [c for c in rows.columns if c != "batch_id"]
    mark = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy("batch_id").agg(F.concat_ws(
        "-", F.count(F.lit(1)), F.sum(mark.cast("decimal(28,0)"))).alias("version"))


class BatchStore:
    """Published tables of order batches below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self, name: str) -> DataFrame:
        """The batches of a table with the version and the run that wrote their rows."""
        latest = zones.latest_run(self.spark, f"{self.path}/tables/{name}")
        if latest is None:
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(latest)

    def publish(self, name: str, wanted: DataFrame, rows: DataFrame, run: str) -> None:
        """Make ``wanted`` (batch_id, zone, version) the batches of the table ``name``.

        ``rows`` holds order rows with their ``zone``, at least those of every
        wanted batch whose version the store does not have yet.
        """
        run = f"{run}-{name}"
        known = reduce(DataFrame.unionByName, [
            self.entries(other) for other in zones.folders(self.spark, f"{self.path}/tables")],
            self.spark.createDataFrame([], ENTRY))
        known = known.groupBy("batch_id", "zone", "version").agg(F.min("run").alias("run"))
        entries = cut_lineage(wanted.join(known, ["batch_id", "zone", "version"], "left"))
        new = entries.filter("run IS NULL").select("batch_id", "zone")
        if not new.isEmpty():
            changed = join_small(rows, new, ["batch_id", "zone"], "left_semi")
            zones.write_run(changed, f"{self.path}/rows/run={run}", ["zone", "batch_id"])
        entries = entries.withColumn("run", F.coalesce("run", F.lit(run)))
        zones.write_run(entries.select(*ENTRY.fieldNames()), f"{self.path}/tables/{name}/run={run}",
                        small=True)

    def read(self, name: str) -> DataFrame:
        """The rows of a table, with their ``zone``; only its batches' folders are read."""
        entries = self.entries(name).drop("version")
        first, last, n = entries.agg(F.min("batch_id"), F.max("batch_id"), F.count("*")).first()
        if not n:
            return self.spark.createDataFrame([], STORED_ROWS).drop("run")
        # This range holds all entries; as a filter it lets the join prune folders.
        entries = entries.filter(F.col("batch_id").between(first, last))
        with zones.few_listing_tasks(self.spark):
            rows = self.spark.read.schema(STORED_ROWS).parquet(f"{self.path}/rows")
        return join_small(rows, entries, ["batch_id", "zone", "run"], "left_semi", rows=n) \
            .select(*schemas.RAW_COLUMNS, "zone")
