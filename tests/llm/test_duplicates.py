"""Exact copies, near copies and repeated passages against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from batchguard.llm import exact_dedup, simhash_dedup, substring_dedup
from tests.llm import cases


def test_exact_copies(spark):
    found = exact_dedup.find_exact_duplicates(cases.documents(spark))
    assert found.count() == 14
    got = cases.by_id(found, "keep_id", "group_size", "kept")
    assert got[1] == (1, 3, True) and got[2] == (1, 3, False) and got[3] == (1, 3, False)
    assert got[11] == (11, 2, True) and got[12] == (11, 2, False)
    assert got[4] == (4, 2, True)
    assert exact_dedup.find_exact_duplicates(cases.empty(spark)).count() == 0
    assert cases.by_id(exact_dedup.find_exact_duplicates(cases.without_ids(spark)), "kept") == {
        None: (False,), 1: (True,)}


def test_frequent_texts_take_the_same_decisions(spark):
    rows = [(i, "common" if i % 3 else f"text {i // 6}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = [cases.by_id(exact_dedup.find_exact_duplicates(docs, frequent_share=share),
                           "keep_id", "group_size") for share in (0.01, 1.0)]
    assert results[0] == results[1] and results[0][200] == (1, 200)


def components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    while True:
        after = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
                 for i in prints}
        if after == label:
            return label
        label = after


@pytest.mark.parametrize("bucket_rows", [simhash_dedup.BUCKET_ROWS, 5])
def test_bucket_links_connect_all_close_fingerprints(spark, bucket_rows):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(15)]
    for _ in range(120):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
            value ^= 1 << bit
        values.append(value)
    prints = dict(enumerate(dict.fromkeys(values)))
    df = spark.createDataFrame([(i, simhash_dedup.signed(v)) for i, v in prints.items()],
                               "node long, fingerprint long")
    labels = simhash_dedup.connected_components(simhash_dedup.bucket_links(df, 3, bucket_rows))
    got = {i: i for i in prints} | {r["node"]: r["component"] for r in labels.collect()}
    assert got == components(prints, 3)


def test_near_copies(spark):
    got = cases.by_id(simhash_dedup.find_near_duplicates(cases.documents(spark)),
                      "fingerprint", "component_id")
    assert got[1] == got[2] == got[3] and got[1][1] == 1
    assert got[5][1] == (4 if (got[4][0] ^ got[5][0]).bit_count() <= 3 else 5)
    assert got[11] == got[12] == (0, 11)
    assert simhash_dedup.find_near_duplicates(cases.empty(spark)).count() == 0
    assert cases.by_id(simhash_dedup.find_near_duplicates(cases.without_ids(spark)),
                       "component_id") == {None: (1,), 1: (1,)}


def test_repeated_passages(spark):
    docs = cases.documents(spark)
    seen, expected = {}, {}
    for row in sorted(docs.distinct().collect(), key=lambda r: r["doc_id"]):
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        drop = set()
        for at in range(len(words) - substring_dedup.WINDOW + 1):
            window = tuple(words[at:at + substring_dedup.WINDOW])
            if seen.setdefault(window, (row["doc_id"], at)) != (row["doc_id"], at):
                drop.update(range(at, at + substring_dedup.WINDOW))
        expected[row["doc_id"]] = (len(words), len(drop), " ".join(
            w for i, w in enumerate(words) if i not in drop))
    found = substring_dedup.remove_repeated_passages(docs)
    assert found.count() == 14
    got = cases.by_id(found, "n_words", "n_removed", "kept_text")
    assert got == expected and got[2][1] == 60 and got[5][1] == 199 and got[9][1] == 60
    assert substring_dedup.remove_repeated_passages(cases.empty(spark)).count() == 0
    assert cases.by_id(substring_dedup.remove_repeated_passages(cases.without_ids(spark)),
                       "n_removed") == {None: (0,), 1: (0,)}
