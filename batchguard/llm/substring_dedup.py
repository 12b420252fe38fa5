"""Removal of word passages that occur earlier in the corpus.

Every window of WINDOW words is named by two hashes. Sorting the windows by these
brings equal ones together, the earliest first, and all others are copies. A
task's range of the sorted windows may end among equal ones; comparing the ends of
the ranges settles these, so even a passage that most texts hold is spread over
many tasks.

Most windows are unique. To leave them out early, every window names one of its
phrases by content, and only windows whose phrase occurs again are sorted. The
repeated phrases go to the tasks as a bit map of fixed size, which lets through
some unique windows but never stops a repeated one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.functions.joins import join_small
from batchguard.llm.common import collected, read_documents, stored

WINDOW = 20
STEP = WINDOW // 4  # words in one symbol of a suffix
PHRASES = WINDOW - 2 * STEP + 1  # phrases of two symbols in a window
MAP_BITS = 28
ROWS = 1 << 18  # suffixes passed on at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * MIX
        total ^= total >> np.uint64(32)
    return total


def symbols(text: str | None) -> np.ndarray:
    """Hash of the STEP words that start at each word; none for a text without a window."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if len(words) < WINDOW:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return mixed(*[codes[k:len(codes) - STEP + 1 + k] for k in range(STEP)])


def window_phrases(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of a text, and for each window the place of its least phrase."""
    phrases = mixed(codes[:-STEP], codes[STEP:])
    least = np.lib.stride_tricks.sliding_window_view(phrases, PHRASES).argmin(axis=1)
    return phrases, least + np.arange(len(least))


def repeated_phrases(texts: DataFrame) -> np.ndarray:
    """Bit map of the phrases that name windows at two places or more."""
    def run(batches):
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch["text"]:
                codes = symbols(text)
                if len(codes):
                    phrases, places = window_phrases(codes)
                    found.append(phrases[np.unique(places)])
            phrases, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"phrase": phrases.view(np.int64), "n": n})

    bit = F.shiftrightunsigned("phrase", 64 - MAP_BITS)
    marked = collected(
        texts.select("text").mapInPandas(run, "phrase long, n long")
        .groupBy("phrase").agg(F.sum("n").alias("n")).filter("n > 1")
        .select(F.shiftright(bit, 6).alias("place"), F.expr(
            f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - MAP_BITS}) & 63 as int))")
            .alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")))
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[marked["place"]] = marked["bits"].to_numpy().view(np.uint64)
    return bits


def suffixes(texts: DataFrame) -> DataFrame:
    """Suffixes that may be repeated: (first, rest, id, start), two hashes for the words."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_phrases(texts))

    def run(batches):
        bits = shared.value

        def table(ids, rows, parts):
            first, rest, start = map(np.concatenate, zip(*parts))
            return pd.DataFrame({"first": first.view(np.int64), "rest": rest.view(np.int64),
                                 "id": ids.take(np.repeat(rows, [len(p[0]) for p in parts])).values,
                                 "start": start})

        for batch in batches:
            rows, parts, size = [], [], 0
            for row, text in enumerate(batch["text"]):
                codes = symbols(text)
                if not len(codes):
                    continue
                phrases, places = window_phrases(codes)
                at = phrases >> np.uint64(64 - MAP_BITS)
                again = bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))
                start = np.flatnonzero((again & np.uint64(1))[places])
                if not len(start):
                    continue
                rows.append(row)
                parts.append((codes[start], mixed(*[codes[start + k * STEP] for k in (1, 2, 3)]),
                              start))
                size += len(start)
                if size >= ROWS:
                    yield table(batch["id"], rows, parts)
                    rows, parts, size = [], [], 0
            if parts:
                yield table(batch["id"], rows, parts)

    return texts.mapInPandas(run, T.StructType([
        T.StructField("first", T.LongType()), T.StructField("rest", T.LongType()),
        texts.schema["id"], T.StructField("start", T.IntegerType())]))


def copied_windows(texts: DataFrame) -> DataFrame:
    """Windows whose words also start earlier: (id, start)."""
    order = ["first", "rest", "id", "start"]
    groups = suffixes(texts).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches):
        group, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            # A row delivered twice is one suffix, not a copy of itself.
            rows = rows[~rows.duplicated(order)]
            node = rows[["first", "rest"]].to_numpy()
            copy = np.append(np.zeros(min(1, len(node)), bool), (node[1:] == node[:-1]).all(axis=1))
            if last is None and len(rows):
                yield rows[:1].assign(group=group, role="opens")
            yield rows[copy].assign(group=group, role="copy")
            last = rows[-1:] if len(rows) else last
        if last is not None:
            yield last.assign(group=group, role="closes")

    schema = T.StructType([*groups.schema.fields, T.StructField("group", T.IntegerType()),
                           T.StructField("role", T.StringType())])
    found = stored(groups.mapInPandas(run, schema).withColumns({
        # Only the ends of a group are compared again.
        x: F.when(F.col("role") != "copy", F.col(x)) for x in ("first", "rest")}), "copies")
    closed = found.filter("role = 'closes'").groupBy("first", "rest").agg(
        F.min("group").alias("earlier"))
    opened = found.filter("role = 'opens'").join(closed, ["first", "rest"]).filter(
        "earlier < group")
    return found.filter("role = 'copy'").select("id", "start").unionByName(
        opened.select("id", "start"))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def covered(starts: pd.Series) -> pd.Series:
    """Runs of words that windows cover, as begin, end, begin, end, ..."""
    def runs(found) -> np.ndarray:
        found = np.sort(found)
        gap = np.flatnonzero(np.diff(found) > WINDOW)
        return np.column_stack([found[np.append(0, gap + 1)],
                                found[np.append(gap, len(found) - 1)] + WINDOW]).ravel()

    return starts.map(runs)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a window of WINDOW words found earlier.

    Earlier means in a row with a smaller id, or further up in the same text;
    windows are judged on the input. Returns one row per input row: the id,
    n_words, n_removed and kept_text, the remaining words with single spaces.
    Missing texts have no words, and texts shorter than a window stay whole.
    Rows that repeat an id are one document, whose equal windows at the same
    place are not copies of each other; rows without an id lose no word.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = copied_windows(texts.filter("id IS NOT NULL")).groupBy("id").agg(
        F.collect_set("start").alias("starts")).select("id", covered("starts").alias("runs"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, removed in zip(batch["text"], batch["runs"]):
                words, kept, at = (text or "").encode("utf-8", "surrogatepass").split(), [], 0
                for begin, end in [] if removed is None else np.reshape(removed, (-1, 2)):
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"]).assign(
                id=batch["id"].values)

    schema = T.StructType([texts.schema["id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType())])
    return join_small(texts, stored(runs, "covered"), "id", "left").mapInPandas(
        cut, schema).withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    kept = remove_repeated_passages(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))
