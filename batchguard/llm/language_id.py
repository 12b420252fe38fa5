"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in every task and sums the counts with a
grouped aggregation. The model is one matrix of log probabilities whose size
depends on the number of languages and hash buckets only; it is broadcast, and
each text is scored by adding up the rows of its n-grams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchguard.llm.common import bucket, read_documents

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
# Texts are hashed in pieces of so many characters, so memory does not follow
# the length of a text.
PIECE = 1 << 18
UNDETERMINED = "und"


def ngram_buckets(text: str):
    """Yield arrays with the hash bucket of every character n-gram of a text."""
    text = text.lower()
    for at in range(0, len(text), PIECE):
        piece = text[max(0, at - max(ORDERS) + 1):at + PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        new = min(at, max(ORDERS) - 1)  # characters that the last piece has counted
        for n in ORDERS:
            if len(codes) < n:
                continue
            hashed = np.full(len(codes) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                hashed = (hashed ^ codes[k:len(codes) - n + 1 + k]) * np.uint32(0x9E3779B1)
                hashed ^= hashed >> np.uint32(15)
            yield (hashed[max(0, new - n + 1):] % BUCKETS).astype(np.intp)


def count_ngrams(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Sum n-gram counts by language and bucket; a task sends one row for each pair."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for found in ngram_buckets(text):
                    total += np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    return (rows.mapInPandas(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, text_col: str = "text",
          lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learn the languages and their log-probability matrix (bucket by language).

    Every language weighs the same before any text is seen. Rows without a text
    or a language teach nothing; without any row there is no language.
    """
    counts = count_ngrams(labelled, text_col, lang_col).toPandas()
    langs = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, len(langs)), 0.5)
    matrix[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(langs)})] += counts["n"]
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns one row per input row: the id, lang_pred and score, the posterior
    probability of the prediction. A text that is missing or has no letter is
    ``und`` with score 0, as is every text if the model knows no language.
    Repeated rows are predicted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        langs, log_probs = shared.value
        for batch in batches:
            best, scores = [], []
            for text in batch["text"]:
                if not langs or text is None or not any(map(str.isalpha, text)):
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(langs))
                for found in ngram_buckets(text):
                    total += log_probs[found].sum(axis=0, dtype=np.float64)
                top = int(total.argmax())
                best.append(langs[top])
                scores.append(float(1 / np.exp(total - total[top]).sum()))
            yield pd.DataFrame({"id": batch["id"], "lang_pred": best, "score": scores})

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, schema).withColumnRenamed("id", id_col))


# One document in this many is held out from training.
HELD_OUT_OF = 3


def train_on_documents(spark: SparkSession, data_dir: str) -> tuple[list[str], np.ndarray]:
    docs = read_documents(spark, data_dir)
    return train(docs.filter(bucket(F.col("doc_id"), HELD_OUT_OF) != 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third is held out from training."""
    found = identify_languages(read_documents(spark, data_dir), train_on_documents(spark, data_dir))
    return found.select("doc_id", (bucket(F.col("doc_id"), HELD_OUT_OF) == 1).alias("held_out"),
                        "lang_pred", "score")
