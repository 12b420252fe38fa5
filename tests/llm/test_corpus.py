"""Secret scans, decontamination, mixing and the pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from batchguard.llm import decontamination, secret_scan, source_mix
from batchguard.llm.common import new_folder
from tests.llm import cases


def test_secret_positions_and_ledger(spark):
    ledger = new_folder(spark, "test-ledger")
    docs = cases.documents(spark)
    text = docs.filter("doc_id = 10").first()["text"]
    got = cases.by_id(secret_scan.scan_secrets(docs, ledger), "findings")
    access = text.index("AKIA")
    assert [tuple(f) for f in got[10][0]] == [
        (0, "assign", text.index('" AKIA')), (access, "access", access + 17),
        (access + 18, "hex", len(text))]
    assert got[12] == got[1] == ([],)

    def scanned():
        return spark.read.schema(secret_scan.LEDGER).parquet(ledger).count()

    first = scanned()
    assert first == 12 * len(secret_scan.RULES)  # 11 texts, one delivered twice
    assert cases.by_id(secret_scan.scan_secrets(docs, ledger), "findings") == got
    assert scanned() == first
    newer = (secret_scan.Rule("hex", r"[0-9a-f]{8,}", version=2),)
    secret_scan.scan_secrets(docs, ledger, rules=newer)
    assert scanned() == first + 12
    assert secret_scan.scan_secrets(cases.empty(spark), ledger).count() == 0


def test_changed_benchmark_passages_are_found(spark):
    item = cases.passage("en", 40, 77).split()
    changed = ["Other," if i % 9 == 4 else w.upper() for i, w in enumerate(item)]
    far = ["other" if i % 4 == 0 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([
        (1, " ".join(["so", *changed[:20]]), 0), (2, " ".join(far), 0), (3, None, 0),
        (4, cases.passage("en", 80, 5), 0), (5, " ".join(item[30:]), 0)],
        "doc_id long, text string, item long")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)],
                                      "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert cases.by_id(found, "item_id", "first_word") == {1: (7, 1)}
    assert decontamination.find_contamination(cases.empty(spark), benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_masks_hit_every_window_with_allowed_changes():
    from itertools import combinations
    places = [{at + x for x in mask} for mask in decontamination.MASKS
              for at in range(decontamination.WINDOW - max(mask))]
    for changed in combinations(range(decontamination.WINDOW), decontamination.MAX_CHANGED):
        assert any(not place & set(changed) for place in places)


def test_targets_stop_at_the_repeat_limit():
    got = source_mix.mix_targets({"a": 10, "b": 100, None: 400}, {"a": 3, "b": 2, None: 1})
    assert got["a"] == 30 and got["b"] == 300 and got[None] == 180


def test_quotas_are_dealt_exactly():
    quotas = np.array([5, 0, 1000, 77])
    dealt = source_mix.split_quotas(quotas, 7)
    assert dealt.shape == (7, 4) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 7


def test_mix(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 11 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, source_mix.rotating_weights, shards=5)
    found = mix.join(docs, "doc_id").collect()
    assert found and mix.collect() and cases.by_id(mix, "shards") == cases.by_id(
        source_mix.mix_sources(docs, source_mix.rotating_weights, shards=5), "shards")
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["source"] == source]
        taken = sum(r["size"] * len(r["shards"]) for r in own)
        assert abs(taken - own[0]["target"]) <= 0.01 * own[0]["target"]
    assert max(len(r["shards"]) for r in found) <= source_mix.MOST_REPEATS
    assert source_mix.write_order(docs, mix).count() == sum(len(r["shards"]) for r in found)
    odd = source_mix.mix_sources(cases.documents(spark), source_mix.rotating_weights)
    assert odd.count() == 14
    assert source_mix.mix_sources(cases.empty(spark), source_mix.rotating_weights).count() == 0


def test_pipeline_stages(spark, tmp_path):
    item = cases.passage("en", 60, 1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = []
    docs = cases.documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-corpus")
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] == set(range(1, 11))
    assert kept[1] == {1, 4, 5, 6, 7, 8, 9, 10}
    assert kept[3] <= {4, 5, 6, 7, 8, 10} and {4, 6, 7, 8, 10} <= kept[3]
    docs = cases.empty(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
