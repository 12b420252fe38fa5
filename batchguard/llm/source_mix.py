"""Mixing sources to target weights over output shards.

Every source is cut into blocks by a hash of the document id. A source's target
fixes how many of its blocks are drawn, repeats counted. A splitting tree then
deals these exact quotas to the shards: at each node a multivariate
hypergeometric draw decides how many blocks of each source go to the left half,
so every shard gets a random mix and no block is lost or dealt twice. Each shard
takes its own range of every source's permuted blocks and shuffles them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small
from batchguard.llm.common import read_documents, stored, words

BLOCKS = 1024
SHARDS = 32
SEED = 7
# No document is taken more often than this.
MOST_REPEATS = 3


def mix_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                total: float | None = None) -> dict[str | None, float]:
    """Share ``total`` words (by default all) among sources by weight.

    A source takes at most MOST_REPEATS times its own words; what is above that
    goes to the other sources by weight, until nothing is above.
    """
    left = Fraction(sum(sizes.values()) if total is None else total)
    left = min(left, Fraction(MOST_REPEATS * sum(sizes.values())))
    targets, free = {}, dict(weights)
    while free:
        share = left / sum(Fraction(w) for w in free.values())
        full = {s for s, w in free.items() if share * Fraction(w) > MOST_REPEATS * sizes[s]}
        if not full:
            return {s: float(t) for s, t in
                    (targets | {s: share * Fraction(w) for s, w in free.items()}).items()}
        for s in full:
            targets[s] = Fraction(MOST_REPEATS * sizes[s])
            left -= targets[s]
            del free[s]
    return {s: float(t) for s, t in targets.items()}


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Deal each source's number of blocks to the shards; one row per shard."""
    if shards == 1:
        return quotas[None, :]
    rng, left = np.random.default_rng([seed, shards, int(quotas.sum())]), shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards,
                                            method="marginals")
    return np.vstack([split_quotas(taken, left, seed + 1),
                      split_quotas(quotas - taken, shards - left, seed + 2)])


def draw_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Decide how often one source takes each of its blocks, and in which order.

    Whole passes over the source come first; in the last pass a block is taken
    if that brings the source nearer to its target.
    """
    blocks = blocks.sort_values("block", ignore_index=True)
    size, target = int(blocks["words"].sum()), float(blocks["target"].iloc[0])
    passes = int(target // size) if size else 0
    left, draws, order = target - passes * size, [[] for _ in range(len(blocks))], 0
    for number in range(passes + 1):
        for at in np.random.default_rng([SEED, number]).permutation(len(blocks)):
            count = int(blocks["words"].iloc[at])
            if number == passes:
                if not 0 < count <= 2 * left:
                    continue
                left -= count
            draws[at].append(order)
            order += 1
    return pd.DataFrame({"source": blocks["source"], "block": blocks["block"], "draws": draws})


def mix_sources(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", shards: int = SHARDS) -> DataFrame:
    """Decide how often and into which shards a mix takes each document.

    ``weights`` gets the sorted sources (a missing one last) and returns their
    weights. The mix has as many words as the input. Returns one row per input
    row: the id, size (words), source_size, target (words of its source in the
    mix) and shards, one number for each time it is taken. No document is taken
    more than MOST_REPEATS times. Rows without words may be taken but add none.
    Rows that repeat an id are taken alike; reruns agree. One row per source
    and BLOCKS rows per source are the largest tables besides the documents.
    """
    spark = docs.sparkSession
    block = F.coalesce(F.pmod(F.xxhash64(F.lit(SEED), F.col(id_col)), F.lit(BLOCKS)), F.lit(0))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.size(words(F.col(text_col))).cast("long").alias("size"),
                              block.alias("block")), "sizes")
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    sizes = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mix_targets(sizes, dict(zip(names, weights(names))))
    facts = spark.createDataFrame([(s, sizes[s], targets[s]) for s in names],
                                  "name string, source_size long, target double")

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_small(left, right, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    draws = stored(with_source(blocks, facts).groupBy("source").applyInPandas(
        draw_blocks, "source string, block long, draws array<long>"), "draws")
    taken = {r[0]: r[1] for r in draws.groupBy("source").agg(F.sum(F.size("draws"))).collect()}
    ends = split_quotas(np.array([taken[s] for s in names], dtype=np.int64), shards).cumsum(axis=0)
    limits = spark.createDataFrame([(s, ends[:, i].tolist()) for i, s in enumerate(names)],
                                   "name string, ends array<long>")

    def shard(draw: Column) -> Column:
        return F.size(F.filter("ends", lambda end: end <= draw))

    placed = with_source(draws, limits).select(
        F.col("source").alias("name"), F.col("block").alias("of"),
        F.transform("draws", shard).alias("shards"))
    found = join_small(with_source(rows, facts), placed,
                       F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("of")))
    return found.select(F.col("id").alias(id_col), "size", "source_size", "target", "shards")


def write_order(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, once for each time they are taken, shuffled in their shard.

    Adds shard and place; rows lie in that order. A document without an id is
    not in the mix, and columns of ``docs`` with the new names are replaced.
    """
    placed = mix.select(id_col, F.posexplode("shards").alias("copy", "shard")).distinct()
    placed = placed.select(id_col, "shard", F.xxhash64(F.lit(SEED), id_col, "copy").alias("place"))
    return (docs.drop("shard", "place").join(placed, id_col)
            .repartitionByRange("shard", "place").sortWithinPartitions("shard", "place"))


def rotating_weights(names: list) -> list[int]:
    """Weights 1, 2, 3, repeating."""
    return [i % 3 + 1 for i in range(len(names))]


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mix = mix_sources(read_documents(spark, data_dir), rotating_weights)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.size("shards")).alias("taken"), "shards")
