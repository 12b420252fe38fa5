"""Output zones: summaries, metric history, remediated, quarantine, alerts, ...

Every run of a job writes its whole output into a folder of its own
(``<zone>/run=<start time>-<id>``). Spark puts a ``_SUCCESS`` file into the
folder as the last step of a write, so a folder with that file is complete,
also when it holds no rows. ``latest_run`` finds the newest complete folder;
readers of another run's output go by it and never see a run that broke off.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def latest_run(spark: SparkSession, zone: str) -> str | None:
    """The newest run folder of a zone that was written to its end, if any."""
    if not exists(spark, zone):
        return None
    for name in sorted(folders(spark, zone), reverse=True):
        if name.startswith("run=") and exists(spark, f"{zone}/{name}/_SUCCESS"):
            return f"{zone}/{name}"
    return None


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder (nothing if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def make_folders(spark: SparkSession, paths: list[str]) -> None:
    """Create empty folders, so that batches left without rows can be read like others."""
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        fs.mkdirs(p)


def refuse_overlap(output: str, *inputs: str) -> None:
    """Never write into an input folder (or an input into an output)."""
    out = output.rstrip("/") + "/"
    for src in inputs:
        s = src.rstrip("/") + "/"
        if out.startswith(s) or s.startswith(out):
            raise ValueError(f"output {output} overlaps input {src}")


def spread(df: DataFrame, by: list[str]) -> DataFrame:
    """Bring each partition of a small table together, and deal the partitions to all cores.

    Such a table costs time by its number of files, not by its size. Without a
    stated number of tasks, adaptive execution would give all its files to one.
    """
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *by)


def overwrite_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                         options: dict | None = None, small: bool = False) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it has.

    ``small`` marks a per-batch control table: it is first hash-partitioned
    by the partition columns, so each batch becomes one file. Order rows are
    never shuffled for a write; they are stored by batch already.
    """
    if small:
        df = spread(df, by)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*by).format(fmt))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def write_run(df: DataFrame, path: str, by: list[str] | None = None, fmt: str = "parquet",
              options: dict | None = None, small: bool = False) -> None:
    """Write a run's whole output to ``path``, a folder of this run alone.

    ``small`` marks a per-batch control table, see ``overwrite_partitions``.
    """
    if small and by:
        df = spread(df, by)
    elif small:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .options(**(options or {})).partitionBy(*by or []).format(fmt).save(path)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Let each core list many folders while tables are opened.

    By default Spark starts one task for each folder, up to 10,000, and a task takes far
    longer than the listing of one batch's folder.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_zone(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a zone back with a fixed schema; an unwritten zone reads as empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    with few_listing_tasks(spark):
        df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*schema.fieldNames())
