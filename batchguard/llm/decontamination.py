"""Benchmark passages in training texts, found with spaced seeds.

A spaced seed hashes only the words under its mask, so a changed word between
them does not hide a copied passage. The two masks below together hit every
passage of WINDOW words in which at most MAX_CHANGED words were replaced. Hits
are then verified word by word along their alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.functions.joins import join_small
from batchguard.llm.common import read_documents, stored
from batchguard.sources.tables import table_path

MASKS = ((0, 2, 4, 6, 8, 10), (0, 1, 4, 5, 8, 9))
WINDOW = 13
MAX_CHANGED = 2


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed_hits(texts: DataFrame) -> DataFrame:
    """One row per text, mask and position: (id, seed, at). ``texts`` has id and words."""
    def under(mask: tuple[int, ...]) -> Column:
        last = F.size("codes") - 1 - max(mask)
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            F.lit(MASKS.index(mask)), *[F.get("codes", i + offset) for offset in mask])))

    codes = texts.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    seeds = F.explode(F.array(*[under(mask) for mask in MASKS])).alias("seeds")
    return codes.select("id", seeds).select("id", F.posexplode("seeds").alias("at", "seed"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Find the texts that hold a passage of a benchmark item.

    A passage is WINDOW words in a row of which at most MAX_CHANGED differ;
    case and punctuation do not count. Returns one row per text and item: the
    id, the item's id, same_words (most equal words in one window) and
    first_word, where the item's first word lies in the text, which is negative
    if the text starts inside the item. Clean texts have no row. Missing texts,
    and texts or items with fewer words than a window, match nothing. Repeated
    ids give one row per item; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).alias("item"),
                                    plain_words(F.col(item_text_col)).alias("item_words"))
                   .filter(F.size("item_words") >= WINDOW).distinct(), "benchmark")
    wanted = seed_hits(items.select(F.col("item").alias("id"), F.col("item_words").alias("words")))
    wanted = wanted.select("seed", F.col("id").alias("item"), F.col("at").alias("item_at"))
    hits = join_small(seed_hits(texts.select("id", plain_words(F.col("text")).alias("words"))),
                      wanted, "seed")
    places = stored(hits.select("id", "item", (F.col("at") - F.col("item_at")).alias("first_word"))
                    .distinct(), "seed-hits")

    same = F.transform("item_words", lambda w, i: F.coalesce(
        F.get("words", F.when(F.col("first_word") + i >= 0, F.col("first_word") + i)) == w,
        F.lit(False)).cast("int"))
    sums = F.transform(F.sequence(F.lit(1), F.size("same") - WINDOW + 1), lambda i: F.aggregate(
        F.slice("same", i, WINDOW), F.lit(0), lambda total, x: total + x))
    checked = (join_small(texts, places, "id")
               .select("id", "item", "first_word", plain_words(F.col("text")).alias("words"))
               .join(items, "item")
               .select("id", "item", "first_word", same.alias("same"))
               .select("id", "item", "first_word", F.array_max(sums).alias("same_words"))
               .filter(F.col("same_words") >= WINDOW - MAX_CHANGED))
    best = F.max(F.struct("same_words", "first_word")).alias("best")
    return checked.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.same_words",
        "best.first_word")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold passages of benchmark items."""
    return find_contamination(read_documents(spark, data_dir),
                              spark.read.parquet(table_path(data_dir, "benchmark")))
