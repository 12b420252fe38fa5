"""Language, toxicity, quality and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from batchguard.llm import language_id, language_model, quality, toxicity
from tests.llm import cases


def test_languages(spark):
    docs = cases.documents(spark)
    model = language_id.train(docs)
    got = cases.by_id(language_id.identify_languages(docs, model), "lang_pred", "score")
    assert [got[i][0] for i in (1, 4, 6, 7, 8)] == ["en", "en", "de", "de", "en"]
    assert got[11] == got[12] == got[13] == ("und", 0.0)
    assert language_id.identify_languages(cases.empty(spark), model).count() == 0
    untaught = language_id.train(cases.empty(spark))
    assert cases.by_id(language_id.identify_languages(docs, untaught), "lang_pred")[1] == ("und",)
    assert language_id.identify_languages(cases.without_ids(spark), model).count() == 2


def test_pieces_of_a_long_text_give_the_same_ngrams(monkeypatch):
    def total():
        return Counter(int(x) for part in language_id.ngram_buckets("abcdefgh" * 5) for x in part)

    whole = total()
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert total() == whole


def test_look_up_finds_all_keys_and_no_others():
    last = np.iinfo(np.int64).max
    keys = np.unique(np.append(np.random.default_rng(1).integers(-last, last, 5000), [-last - 1, 7, 8, 9, last]))
    wanted = np.concatenate([keys, keys[:-1] + 1, keys[1:] - 1])
    found = language_model.look_up(keys, language_model.key_groups(keys), wanted)
    assert (found == np.searchsorted(keys, wanted)).all()


def split_words(text):
    return (text or "").encode().lower().split()


def test_suffix_tree_scores(spark):
    docs = cases.documents(spark).filter("doc_id < 12").dropDuplicates(["doc_id"])
    taught = docs.filter("doc_id <> 6")
    tree, counts = model = language_model.train(taught)
    known = Counter()
    for row in taught.collect():
        known.update(split_words(row["text"]) + [b""])
    total, distinct = sum(known.values()), len(known)
    got = cases.by_id(language_model.score_texts(docs, model), "n_tokens", "n_known",
                      "train_tokens", "base_score", "score")
    for row in docs.collect():
        words = split_words(row["text"]) + [b""]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        found = got[row["doc_id"]]
        assert found[:3] == (len(words), sum(known[w] > 0 for w in words), total)
        assert found[3] == pytest.approx(base)
    assert got[1][4] > got[1][3]  # the tree has learned the repeated text
    odd = cases.by_id(language_model.score_texts(cases.documents(spark), model), "n_tokens")
    assert odd[12] == (1,)
    nothing = language_model.train(cases.empty(spark))
    assert cases.by_id(language_model.score_texts(docs, nothing), "n_known")[1] == (0,)
    assert language_model.score_texts(cases.empty(spark), model).count() == 0


def test_next_word_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([(i, "a b a c a b b" * (i % 3 + 1)) for i in range(60)],
                                 "doc_id long, text string")
    totals, table = model = language_model.train(docs)
    weights = {r["key"]: (r["weight"], r["rest"]) for r in table.collect()}
    words = {w for r in docs.collect() for w in r["text"].split()}
    unseen = 10 ** totals.log_unseen
    for before in ("", "a ", "b a ", "c a "):
        total = sum(10 ** next_log(model, weights, before + word) for word in words)
        total += 10 ** next_log(model, weights, before)  # the end of the text
        assert 1 - 50 * unseen < total <= 1 + 1e-9


def next_log(model, weights, text):
    """log10 probability of the last word after the others, or of the end after a space."""
    column = pa.array([text])
    (_, codes, _, _), = language_model.tokens(column)
    if text and not text.endswith(" "):
        codes = codes[:-1]
    log, last = model[0].log_unseen, len(codes) - 1
    for _, ends, strings in language_model.weighted_strings(
            codes, np.arange(len(codes)), model[0].longest, model[0].repeated):
        for end, key in zip(ends, strings.view("int64")):
            weight, rest = weights.get(int(key), (0, 0))
            log += weight * (end == last) + rest * (end == last - 1)
    return log


def test_rare_contexts_count_in_a_large_corpus(spark):
    """Four occurrences teach a next word, however many other tokens there are."""
    others = [f"w{i}" for i in range(20000)]
    rows = [(i, "plum pear fig") for i in range(4)] + [
        (i, " ".join(random.Random(i).choices(others, k=30000))) for i in range(4, 104)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = language_model.train(docs)
    got = cases.by_id(language_model.score_texts(docs.filter("doc_id = 0"), model),
                      "base_score", "score")[0]
    assert got[1] > got[0] + 6


def test_long_contexts_decide_the_next_word(spark):
    """What follows "same words" depends on the word before them."""
    rows = [(i, f"{a} same words {b}") for i in range(40)
            for a, b in (("red", "apple"), ("blue", "plum"))]
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    tests = [(1, "red same words apple"), (2, "red same words plum")]
    got = cases.by_id(language_model.score_texts(
        spark.createDataFrame(tests, "doc_id long, text string"), model), "score")
    assert got[1][0] > got[2][0] + 0.5


def test_toxicity(spark):
    plain, insult = cases.passage("en", 30, 1), "splorgh"  # an invented insult
    rows = [(i, f"{plain} {insult if i % 4 == 0 else ''} {cases.passage('en', 5, i)}",
             int(i % 4 == 0)) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, f"{plain} SPL0RGH!"), (2, plain), (3, None), (4, "")],
                                 "doc_id long, text string")
    got = cases.by_id(toxicity.score_toxicity(docs, labelled), "score")
    assert got[1][0] > 0.5 > 0.1 > got[2][0] and got[3] == got[4]
    assert cases.by_id(toxicity.score_toxicity(docs, labelled.limit(0)), "score")[1] == (0.0,)


def test_exception_phrases_cancel_matches():
    lexicon = toxicity.automaton({" splor": 3.0})
    spared = toxicity.automaton({" dear splorgh ": 0.0})
    assert toxicity.measure("dear splorgh", lexicon, spared)[0] == 0
    assert toxicity.measure("you splorgh", lexicon, spared)[0] == 1


def test_quality(spark):
    docs = spark.createDataFrame(
        [(i, cases.passage("en", 50, i) if i % 5 else "buy! $$$ " * 40, "a" if i % 2 else None, "en")
         for i in range(100)], "doc_id long, text string, source string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 <> 0) as quality").filter("doc_id < 60")
    got = cases.by_id(quality.score_quality(docs, labels), "score")
    assert all((got[i][0] >= 0.5) == (i % 5 != 0) for i in range(100))
    odd = cases.documents(spark)
    assert quality.score_quality(odd, labels.limit(0)).count() == 14
    assert quality.score_quality(cases.empty(spark), labels).count() == 0


def test_toxic_lexicon_keeps_every_term_that_qualifies(spark):
    # Made-up words, more than 20,000 of them, in four toxic texts.
    words = ["".join(chr(97 + int(d)) for d in f"{i:05d}") for i in range(21_000)]
    taught = spark.createDataFrame([(i, " ".join(words), 1) for i in range(4)]
                                   + [(10 + i, "kind words only", 0) for i in range(20)],
                                   "doc_id long, text string, toxic int")
    lexicon, _ = toxicity.learn_lexicon(taught)
    assert {f" {w} "[:7] for w in words} <= set(lexicon)


def test_exceptions_cover_only_the_words_inside_them():
    lexicon = toxicity.automaton({" bad ": 2.0})
    spared = toxicity.automaton(dict.fromkeys([" not bad ", " bad luck "], 0.0))
    found = [toxicity.measure(t, lexicon, spared)[0] for t in
             ("not bad", "bad luck", "so bad", "not bad but bad", "bad luck not bad luck", "not good, bad")]
    assert found == [0.0, 0.0, 1.0, 1.0, 0.0, 1.0]


def test_frequent_strings_are_found_over_all_groups_and_pieces(spark, monkeypatch):
    texts = spark.createDataFrame([(" ".join(f"w{j}" for j in range(i, i + 40)),) for i in range(0, 400, 3)],
                                  "text string").repartition(3)
    _, every, _, _ = next(language_model.tokens(pa.array([r["text"] for r in texts.collect()])))
    everything = spark.sparkContext.broadcast(language_model.bit_map(
        spark.createDataFrame([(int(x),) for x in np.unique(every).view(np.int64)], "key long")))
    counts = Counter(int(x) for x in np.concatenate([keys for keys, _ in language_model.longer_strings(
        pa.array([r["text"] for r in texts.collect()]), 1, everything.value)]))
    frequent = {x for x, n in counts.items() if n >= language_model.LEAST_COUNT}
    assert 0 < len(frequent) < len(counts)
    monkeypatch.setattr(language_model, "GROUP_STRINGS", 100)
    found = language_model.frequent_map(texts, 1, everything, len(every))
    keys = np.array(sorted(counts), np.uint64)
    assert {int(x) for x in keys[language_model.marked(found, keys)]} >= frequent
    assert language_model.marked(found, keys).sum() < len(keys)
    wanted = spark.sparkContext.broadcast(found)
    got = language_model.count_longer(texts, 1, everything, wanted).collect()
    assert {r["key"] % 2**64: r["n"] for r in got} == {x: counts[x] for x in frequent}


def test_full_map_holds_back_most_other_strings(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAP_BITS", 14)
    keys = language_model.mixed(np.arange(1, 41_001, dtype=np.uint64))
    own, others = keys[:1000], keys[1000:]
    bits = language_model.bit_map(spark.createDataFrame([(int(x),) for x in own.view(np.int64)], "key long"))
    assert language_model.marked(bits, own).all()
    assert language_model.marked(bits, others).mean() < 0.03  # one place for each key lets 6% pass


def test_only_the_map_itself_is_collected(spark, monkeypatch):
    keys = spark.range(1 << 18).selectExpr("xxhash64(id) AS key")
    fetched, fetch = [], type(keys).toArrow

    def counted(df):
        fetched.append(fetch(df))
        return fetched[-1]

    monkeypatch.setattr(type(keys), "toArrow", counted)
    bits = language_model.bit_map(keys)
    assert language_model.marked(bits, fetch(keys).column("key").to_numpy().view(np.uint64)).all()
    assert sum(table.nbytes for table in fetched) < 1.1 * len(bits)


def test_strings_sent_to_tasks_are_chosen_without_a_sort_by_count(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b c d{i % 5} e{i % 7} f a b") for i in range(60)],
                                 "doc_id long, text string")
    model = language_model.train(docs)
    weights, plans, fetch = model[1], [], type(docs).toArrow

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return fetch(df)

    monkeypatch.setattr(type(docs), "toArrow", noted)
    every = cases.by_id(language_model.score_texts(docs, model), "n_known", "base_score", "score")
    monkeypatch.setattr(language_model, "FREQUENT", 10)
    few = cases.by_id(language_model.score_texts(docs, model), "n_known", "base_score", "score")
    assert len(every) == 60
    for doc_id, values in every.items():
        assert few[doc_id] == pytest.approx(values)
    assert plans and not any("TakeOrdered" in plan for plan in plans)

    total = weights.count()
    assert weights.filter(language_model.among_most_frequent(weights, total)).count() == total
    keys = language_model.mixed(np.arange(1, 10_001, dtype=np.uint64)).view(np.int64)
    table = spark.createDataFrame([(int(x), 9 if i < 100 else 4) for i, x in enumerate(keys)], "key long, n long")
    sent = table.filter(language_model.among_most_frequent(table, 5_000)).groupBy("n").count().collect()
    sent = {r["n"]: r["count"] for r in sent}
    assert sent[9] == 100 and 4_700 < sent[4] < 5_100
