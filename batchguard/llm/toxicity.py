"""Toxicity by a weighted lexicon that an Aho-Corasick automaton matches.

Texts are folded first, so that look-alike letters and digits in place of
letters hide no word. The lexicon holds word beginnings that labelled toxic
texts use far more often than others, weighted by their log ratio. Exceptions
are two-word phrases around such a word that harmless texts use; they cancel
the match inside. The weights found in a text, also in proportion to its
length, give the probability of the toxic label.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.llm.common import bucket, read_documents, stored
from batchguard.llm.logistic import fit_on_sample, predict_logistic
from batchguard.sources.tables import table_path

# Look-alike letters of other alphabets, and digits and signs used as letters.
FOLDED = str.maketrans(
    "авекмнорстухіјѕ" "αβεικνορτυχ" "0134578@$",
    "abekmhopctyxijs" "abeikvoptux" "oieastbas")
LETTERS = re.compile(r"[^\W_]+")
# Lengths of the word beginnings in the lexicon; the end of a word counts as one.
STEMS = (4, 5, 6, 7, 8, 10, 12)
LEAST_DOCUMENTS = 4
LEAST_WEIGHT = 1.5
THRESHOLD = 0.3


def fold(text: str | None) -> str:
    """Lower-case words with letters unified, each followed by one space."""
    return " ".join(["", *LETTERS.findall((text or "").lower().translate(FOLDED)), ""])


def stems(words) -> set[str]:
    return {f" {word} "[:size + 1] for word in words for size in STEMS}


def phrases(folded: str, lexicon: ahocorasick.Automaton) -> set[str]:
    """Each lexicon match's word with the word before it, and with the one after it."""
    found = set()
    for end, (length, _) in lexicon.iter(folded):
        start = end - length + 1
        stop = folded.index(" ", start + 1)
        before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
        if before >= 0:
            found.add(folded[before:stop + 1])
        if after >= 0:
            found.add(folded[start:after + 1])
    return found


def count_terms(labelled: DataFrame, terms) -> DataFrame:
    """In how many texts of either label each term occurs: (term, toxic, n)."""
    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                seen[int(label)].update(terms(fold(text)))
                seen[int(label)][""] += 1
            for label, counts in seen.items():
                if counts:
                    yield pd.DataFrame({"term": list(counts), "toxic": label,
                                        "n": list(counts.values())})

    return (labelled.mapInPandas(count, "term string, toxic int, n long").groupBy("term")
            .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                 F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other")))


def automaton(terms: dict[str, float]) -> ahocorasick.Automaton | None:
    """An automaton over terms that yields their length and weight; None without terms."""
    if not terms:
        return None
    built = ahocorasick.Automaton()
    for term, weight in terms.items():
        built.add_word(term, (len(term), weight))
    built.make_automaton()
    return built


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, float], set[str]]:
    """Weighted terms and exception phrases from rows with text and toxic (0 or 1).

    All terms that qualify are used; the labelled texts bound their number.
    """
    counts = stored(count_terms(labelled, lambda folded: stems(folded.split())).filter(
        (F.col("toxic") >= LEAST_DOCUMENTS) | (F.col("term") == "")), "term-counts")
    totals = counts.filter("term = ''").first()
    if totals is None or not totals["toxic"] or not totals["other"]:
        return {}, set()
    weight = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log(
        (F.col("other") + 0.5) / (totals["other"] + 1))
    chosen = (counts.filter(F.col("term") != "")
              .withColumn("weight", weight).filter(F.col("weight") >= LEAST_WEIGHT)
              .orderBy("term").collect())
    lexicon = {r["term"]: r["weight"] for r in chosen}
    found = automaton(lexicon)
    if found is None:
        return {}, set()
    shared = labelled.sparkSession.sparkContext.broadcast(lexicon)
    built: list = []

    def around(folded: str) -> set[str]:
        if not built:
            built.append(automaton(shared.value))
        return phrases(folded, built[0])

    harmless = (count_terms(labelled, around).filter(
        (F.col("other") >= LEAST_DOCUMENTS) & (F.col("other") > 4 * F.col("toxic"))
        & (F.col("term") != "")).collect())
    return lexicon, {r["term"] for r in harmless}


def measure(text: str | None, lexicon, exceptions) -> list[float]:
    """Whether a text has matches, their weight, and their weight for its length."""
    folded = fold(text)
    spared = [] if exceptions is None else sorted(
        (end - length + 1, end) for end, (length, _) in exceptions.iter(folded))
    # How far the exceptions reach that start at or before each of their starts.
    reach = list(accumulate((end for _, end in spared), max))
    best: dict[int, float] = {}  # by the start of the word
    for end, (length, weight) in ([] if lexicon is None else lexicon.iter(folded)):
        start = end - length + 1
        if weight > best.get(start, 0.0):
            before = bisect_right(spared, (start, len(folded)))
            if not before or reach[before - 1] < end:
                best[start] = weight
    total = sum(best.values())
    return [float(total > 0), float(np.log1p(total)), total / (folded.count(" ") + 10)]


def measure_texts(docs: DataFrame, model: tuple[dict[str, float], set[str]], id_col: str,
                  text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        lexicon = automaton(shared.value[0])
        exceptions = automaton(dict.fromkeys(shared.value[1], 0.0))
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [
                measure(text, lexicon, exceptions) for text in batch["text"]]})

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("found", T.ArrayType(T.DoubleType()))])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, schema)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every text by what ``labelled`` rows of the same columns teach.

    Returns one row per input row: the id and score, the probability of the
    toxic label. Missing and empty texts are scored as texts without a match.
    Rows without a label teach nothing; without both labels every score is 0.
    Repeated rows are scored each; other columns are ignored.
    """
    taught = labelled.filter(F.col(label_col).isNotNull())
    model = learn_lexicon(taught.select(F.col(text_col).alias("text"),
                                        F.col(label_col).cast("int").alias("toxic")))
    known = measure_texts(taught, model, id_col, text_col).withColumnRenamed("id", id_col).join(
        taught.select(id_col, label_col), id_col)
    beta = fit_on_sample(known, "found", label_col, id_col) if model[0] else None

    @F.pandas_udf("double")
    def probability(found: pd.Series) -> pd.Series:
        if beta is None or found.empty:
            return pd.Series(0.0, index=found.index)
        return pd.Series(predict_logistic(beta, np.stack(found)), index=found.index)

    return measure_texts(docs, model, id_col, text_col).select(
        F.col("id").alias(id_col), probability("found").alias("score"))


HELD_OUT_OF, HELD_OUT = 4, 2
# Most labels that training uses, those with the least hashes of their ids. They
# are few enough to go to the texts, which then need no shuffle.
TRAINING_LABELS = 200_000


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document; labels of a quarter are held out."""
    docs = read_documents(spark, data_dir)
    held_out = bucket(F.col("doc_id"), HELD_OUT_OF) == HELD_OUT
    labels = (spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
              .filter(~held_out & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_LABELS))
    scored = score_toxicity(docs, docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
