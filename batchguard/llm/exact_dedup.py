"""Exact duplicates of texts, with the most frequent texts handled apart.

One text may make up a third of the corpus. A Misra-Gries pass finds the
digests that can be that frequent; their exact counts and winners are a few
rows, so every task marks their copies without moving them. All other digests
are grouped with an ordinary shuffle in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.llm.common import WHITE_SPACE, read_documents, stored

# Digests on more than this share of the rows are sure to be found; at most
# three times its inverse are ever broadcast.
FREQUENT_SHARE = 0.002


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Assign every row the row that stays of all rows with an equal text.

    Texts are equal if they are identical once each run of white space is one
    space; a missing text equals the empty text. The smallest id of a group
    stays. Returns one row per input row: the id, keep_id, group_size, kept and
    text_sha256. Rows that repeat an id count in group_size and share its
    decision; a row without an id stays only if no equal text has one. Other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    digests = stored(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest")),
                     "digests")

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(F.min("id").alias("keep_id"),
                                          F.count("*").alias("group_size"))

    candidates = digests.stat.freqItems(["digest"], frequent_share).select(
        F.explode("digest_freqItems").alias("digest")).distinct()
    frequent = winners(digests.join(F.broadcast(candidates), "digest", "left_semi"))
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    rest = marked.filter(F.col("group_size").isNull()).select("id", "digest")
    decided = marked.filter(F.col("group_size").isNotNull()).unionByName(
        rest.join(winners(rest), "digest"))
    return decided.select(F.col("id").alias(id_col), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return find_exact_duplicates(read_documents(spark, data_dir))
