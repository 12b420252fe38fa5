"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are cut into blocks. Two that differ in at most k bits agree on
all but k blocks, so they share a bucket for one choice of the other blocks.
Only fingerprints in one bucket are compared, and a bucket reports a spanning
set of links instead of all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.llm.common import read_documents, stored
from batchguard.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
# Blocks that two close fingerprints must share; with all six blocks of 64 bits
# that is about 32 bits, which few unrelated fingerprints have in common.
SHARED_BLOCKS = 3
# A bucket with more distinct fingerprints is split by further blocks, which
# leaves at most 2 ** 17 in one.
BUCKET_ROWS = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit is the majority of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], 42)
                       for a, b in zip(starts, ends[size - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def compute(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"],
                                "fingerprint": [simhash(t, shingle_words) for t in batch["text"]]})

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        compute, schema)


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks of the given bits; fingerprints within ``max_bits`` agree on one of them."""
    blocks = [sum(1 << int(b) for b in part)
              for part in np.array_split(bits, max_bits + SHARED_BLOCKS)]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def links_in_bucket(prints: np.ndarray, nodes: np.ndarray, max_bits: int):
    """Yield a node pair for each link of a spanning forest of the close fingerprints."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            for other in left[close]:
                yield nodes[at], nodes[other]
            reached.extend(left[close])
            left = left[~close]


def bucket_links(prints: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """Links between the nodes of fingerprints that differ in at most ``max_bits`` bits."""
    masks = block_masks(list(range(64)), max_bits)

    def spread(rows: DataFrame, choices) -> DataFrame:
        return rows.select("node", "fingerprint", F.explode(choices).alias("mask")).withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask")))

    rows = spread(prints, F.array(*[F.lit(signed(m)) for m in masks]))
    large = stored(rows.groupBy("mask", "shared").count().filter(F.col("count") > bucket_rows)
                   .select("mask", "shared"), "large-buckets")
    if not large.isEmpty():
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(signed(m)),
            F.array(*[F.lit(signed(m | f)) for f in
                      block_masks([b for b in range(64) if not m >> b & 1], max_bits)]))])
        rows = rows.join(large, ["mask", "shared"], "left_anti").unionByName(
            spread(rows.join(large, ["mask", "shared"], "left_semi"), finer[F.col("mask")])
            .distinct(), allowMissingColumns=True)

    def link(batches):
        for batch in batches:
            found = [pair for prints, nodes in zip(batch["prints"], batch["nodes"])
                     for pair in links_in_bucket(np.asarray(prints).view(np.uint64),
                                                     np.asarray(nodes), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"])

    kind = prints.schema["node"].dataType
    member = F.collect_list(F.struct("fingerprint", "node"))
    return (rows.groupBy("mask", "shared").agg(member.alias("m")).filter(F.size("m") > 1)
            .select(F.col("m.fingerprint").alias("prints"), F.col("m.node").alias("nodes"))
            .mapInPandas(link, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, fingerprint (a signed long) and
    component_id, the smallest id that links lead to. Texts with fewer words
    than a shingle are one shingle; texts without words, missing ones included,
    have fingerprint 0. Equal fingerprints are one node, so copies cost nothing.
    Rows that repeat an id are linked each by their own text. A row without an
    id takes its group's component_id, which is missing if no row has an id.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("node"))
    labels = connected_components(bucket_links(prints.filter("node IS NOT NULL"), max_bits,
                                               bucket_rows))
    groups = prints.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint",
                                                   "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    found = find_near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")
