"""Secret scans over a ledger of text versions.

Every version of every text is addressed by its content. A ledger in shared
storage holds what each rule version found in each blob, so a scan reads only
the pairs of blob and rule version that it has not seen, however many paths or
versions carry the blob, and then joins the findings back to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.llm.common import new_folder, read_documents
from batchguard.sources.zones import exists


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of the group that carries the secret.

    Raise ``version`` with every change, and the ledger scans all blobs anew.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob_id string, kind string, version int, spans {SPANS}"


def spans(text: Column, rule: Rule) -> Column:
    """Code-point ranges of a rule's matches, end exclusive, in order.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to each match's place.
    """
    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.char_length(part))

    def matches(group: int) -> Column:
        return lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)))

    steps = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                         matches(0).alias("match"), matches(rule.group).alias("secret"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"),
                        F.when(x["secret"] >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    none = F.array().cast(SPANS)
    return F.when(text.rlike(rule.pattern),
                  F.aggregate(steps, start, step, lambda s: s["found"])).otherwise(none)


def scan_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan texts whose content the ledger does not know and report every path.

    Returns one row per input row: the id, blob_id (SHA-256 of the text) and
    findings, an array of (start, kind, end) ordered by start and then by the
    order of ``rules``. A missing text counts as empty and has no findings.
    Rows that share a text are reported each, but it is scanned once, or once for
    each row if a whole row is repeated. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = docs.select(F.col(id_col).alias("id"),
                          F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paths = content.select("id", F.sha2("text", 256).alias("blob_id"))
    wanted = spark.createDataFrame([(r.kind, r.version, i) for i, r in enumerate(rules)],
                                   "kind string, version int, rank int")

    versions = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                         for r in rules])
    pending = (paths.groupBy("blob_id").agg(F.min("id").alias("sample"))
               .select("blob_id", "sample", F.explode(versions).alias("rule"))
               .select("blob_id", "sample", "rule.*"))
    if exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger)
        pending = pending.join(known, ["blob_id", "kind", "version"], "left_anti")
    todo = pending.groupBy("blob_id", "sample").agg(F.collect_set("kind").alias("kinds"))

    # One path of each blob gives the text; the digest tells apart texts under one id.
    blobs = content.join(todo.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("sample"))).filter(
        F.sha2("text", 256) == F.col("blob_id"))
    scans = F.array(*[
        F.when(F.array_contains("kinds", r.kind),
               F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                        spans(F.col("text"), r).alias("spans")))
        for r in rules])
    (blobs.select("blob_id", F.explode(F.filter(scans, lambda s: s.isNotNull())).alias("scan"))
     .select("blob_id", "scan.*").write.mode("append").parquet(ledger))

    hits = (spark.read.schema(LEDGER).parquet(ledger).filter(F.size("spans") > 0)
            .join(F.broadcast(wanted), ["kind", "version"]).dropDuplicates(["blob_id", "kind"])
            .select("blob_id", "kind", "rank", F.explode("spans").alias("span"))
            .groupBy("blob_id").agg(F.sort_array(F.collect_list(F.struct(
                "span.start", "rank", "kind", "span.end"))).alias("findings")))
    found = F.transform("findings", lambda f: F.struct(f["start"], f["kind"], f["end"]))
    return paths.join(hits, "blob_id", "left").select(
        F.col("id").alias(id_col), "blob_id",
        F.coalesce(found, F.array().cast("array<struct<start:int,kind:string,end:int>>"))
        .alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of every document, scanning into a new ledger."""
    found = scan_secrets(read_documents(spark, data_dir), new_folder(spark, "secret-ledger"))
    base = ["assign", "access", "hex"]

    def of(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(base))), 256)
        .alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))
