"""Document quality with site evidence, by hierarchical empirical Bayes.

A classifier judges each text by its form. Texts of one host, and of one path
on a host, tend to be alike, so their mean evidence is a posterior for both
levels: a path is shrunk toward its host and a host toward the corpus, the more
so the fewer texts it has. How much follows from how far the sites differ. All
site figures come from grouped sums, so a large host is never gathered.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.llm.common import bucket, read_documents, stored
from batchguard.llm.logistic import fit_on_sample, predict_logistic
from batchguard.sources.tables import table_path

SIGNS = re.compile(r"[^\w\s.,;:'\"()-]")
# Texts of which the prior is worth, if all sites are alike.
MOST_PRIOR = 1e6


def describe(text: str | None) -> list[float]:
    """Figures on the form of a text: length, repetition, signs, capitals, digits, layout."""
    text = text or ""
    words, length = text.split(), max(1, len(text))
    counts, total = Counter(words), max(1, len(words))
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    return [float(np.log1p(len(words))), len(counts) / total,
            max(counts.values(), default=0) / total, repeated / total,
            len(SIGNS.findall(text)) / length * 10, sum(map(str.isupper, words)) / total,
            sum(map(str.isdigit, words)) / total, len(text) / total / 10,
            text.count("\n") / total * 10]


def logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def prior_strength(level: DataFrame, p: str, parent: str) -> float:
    """How many texts the parent's rate is worth, by the method of moments.

    ``level`` has n texts with mean ``p`` for each site. The spread of the
    means beyond what n texts give by chance is what the sites really differ by.
    """
    m = F.col(parent)
    sums = level.agg(F.sum(F.col("n") * (F.col(p) - m) ** 2), F.sum(m * (1 - m)),
                     F.sum("n"), F.sum(F.col("n") * m * (1 - m))).first()
    if not sums[2] or not sums[3]:
        return MOST_PRIOR
    between = (sums[0] - sums[1]) / sums[2]
    within = sums[3] / sums[2]
    return float(min(MOST_PRIOR, max(1.0, within / between))) if between > 0 else MOST_PRIOR


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", host_col: str = "source", path_col: str = "lang",
                  label_col: str = "quality") -> DataFrame:
    """Score every text's quality from its form, its host and its path on the host.

    ``labels`` has the id and a label (1: good) for some texts. Returns one row
    per input row: the id, text_score (the classifier alone), host_score,
    path_score (posterior rates of good texts) and score, the probability that
    combines them. Missing texts are judged as empty ones; a missing host or
    path is a site of its own. Repeated rows count each time. Without labels of
    both kinds every figure is 0.5.
    """
    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "host": batch["host"], "path": batch["path"],
                                "form": [describe(text) for text in batch["text"]]})

    kind, text = docs.schema, T.StringType()
    schema = T.StructType([T.StructField("id", kind[id_col].dataType), T.StructField("host", text),
                           T.StructField("path", text),
                           T.StructField("form", T.ArrayType(T.DoubleType()))])
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(host_col).cast(text).alias("host"),
                              F.col(path_col).cast(text).alias("path"),
                              F.col(text_col).alias("text")).mapInPandas(run, schema), "forms")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    beta = fit_on_sample(rows.join(known, "id"), "form", "label", "id")

    @F.pandas_udf("double")
    def probability(form: pd.Series) -> pd.Series:
        if beta is None or form.empty:
            return pd.Series(0.5, index=form.index)
        return pd.Series(predict_logistic(beta, np.stack(form)), index=form.index)

    judged = stored(rows.select("id", "host", "path", probability("form").alias("text_score")),
                    "text-scores")
    overall = judged.agg(F.avg("text_score")).first()[0] or 0.5
    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"),
                                               F.sum("text_score").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumns({"rate": F.col("good") / F.col("n"), "prior": F.lit(overall)})
    strength = prior_strength(hosts, "rate", "prior")
    hosts = hosts.select(F.col("host").alias("site"), (
        (F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_score"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site").withColumn(
        "rate", F.col("good") / F.col("n"))
    strength = prior_strength(paths, "rate", "host_score")
    paths = paths.select(F.col("host").alias("site"), F.col("path").alias("part"), "host_score", (
        (F.col("good") + strength * F.col("host_score")) / (F.col("n") + strength))
        .alias("path_score"))
    combined = logit(F.col("text_score")) + logit(F.col("path_score")) - logit(F.lit(overall))
    return judged.join(paths, F.col("host").eqNullSafe(F.col("site"))
                       & F.col("path").eqNullSafe(F.col("part"))).select(
        F.col("id").alias(id_col), "text_score", "host_score", "path_score",
        (1 / (1 + F.exp(-combined))).alias("score"))


HELD_OUT_OF = 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; labels of a fifth are held out.

    The source is the host, and the language its first path segment.
    """
    held_out = bucket(F.col("doc_id"), HELD_OUT_OF) == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    scored = score_quality(read_documents(spark, data_dir), labels)
    return scored.withColumns({"held_out": held_out, "kept": F.col("score") >= 0.5})
