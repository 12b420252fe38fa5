"""Small document tables with missing values, repeated rows and clashing columns.

All texts, tokens and keys here are made up for the tests.
"""

from __future__ import annotations

import random

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, id string, "
           "word string, size string")
WORDS = {"en": "the of and water house green river stone light over".split(),
         "de": "der und wasser haus gruen fluss stein licht ueber nicht".split()}


def passage(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(30)) for _ in range(n))


def documents(spark):
    """Ids 1 to 12 with copies and near copies, then odd rows."""
    long = passage("en", 3000, 5)
    texts = [(1, passage("en", 60, 1), "en", "a"), (2, passage("en", 60, 1), "en", "a"),
             (3, passage("en", 60, 1).replace(" ", "\n\t", 3), "en", "b"),
             (4, passage("en", 200, 2), "en", "b"),
             (5, passage("en", 199, 2) + " other", "en", None), (6, passage("de", 80, 3), "de", "a"),
             (7, passage("de", 90, 4), "de", "b"), (8, long, "en", "a"),
             (9, passage("de", 30, 9) + " " + passage("en", 60, 1), None, "c"),
             (10, 'password = "Zq7_made-up" AKIAMADEUPMADEUP0 ' + "0af1" * 8, "en", "c"),
             (11, "", "en", "a"), (12, None, "de", "a"), (13, "12 !? 3½²", None, None)]
    rows = [(i, t, lang, s, len(t or ""), "x", "y", "z") for i, t, lang, s in texts]
    return spark.createDataFrame(rows + [rows[3]], COLUMNS)  # row 4 is delivered twice


def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def without_ids(spark):
    return spark.createDataFrame([(None, passage("en", 40, 1), None, None, None, None, None, None),
                                  (1, passage("en", 40, 1), "en", "a", 1, None, None, None)],
                                 COLUMNS)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
