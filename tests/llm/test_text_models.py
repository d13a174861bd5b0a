"""Fitted text models on small, odd tables.  All texts are made up for these tests."""

from __future__ import annotations

import random

from railyard.llm import byte_bpe, kneser_ney, toxicity


def test_toxicity_separates_texts_and_survives_missing_labels(spark):
    rows = [(i, f"the {i} trains run on time today" + (" you stupid idiot" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(90)]
    labelled = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "id bigint, text string, label int")
    model = toxicity.fit_toxicity(labelled, trees=3, depth=2)
    fresh = spark.createDataFrame([(1, "what an idiot you are", 5), (2, "a quiet evening train", 5), (3, None, 5)],
                                  "id bigint, text string, prediction int")
    scored = model.score(fresh)
    assert scored.columns == ["id", "text", "prediction", "score"]
    found = {r.id: r.score for r in scored.collect()}
    assert found[1] > 0.5 > found[2] and 0 <= found[3] < 0.5
    assert toxicity.fit_toxicity(labelled.limit(0)).score(fresh).first().score == 0.0


def test_perplexity_tells_trusted_language_from_noise(spark):
    words = "the slow train leaves the old station in the early morning rain".split()
    rows = [(i, " ".join(words[(i * k) % 12] for k in range(1, 40)), "en") for i in range(40)]
    rows += [(100, "zqxj vkwp qqzx jjkv xwqz " * 8, "en"), (101, None, None), (102, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trusted = docs.where("doc_id < 40").select("doc_id")
    found = {r.doc_id: r for r in kneser_ney.classify_quality(docs, trusted).collect()}
    assert len(found) == len(rows)
    assert not found[100].kept and found[100].perplexity > 5 * found[7].perplexity
    assert found[101].perplexity is None and not found[101].kept and not found[102].kept
    assert all(found[i].kept for i in range(40))


def test_short_trusted_texts_do_not_loosen_the_limit_of_long_ones(spark):
    rnd = random.Random(5)
    words = "the slow train leaves the old station in the early morning rain".split()
    rows = [(i, " ".join(rnd.choice(words) for _ in range(60)), "en") for i in range(300)]
    rows += [(1000 + i, "".join(rnd.choice("bcdfghjkpqxz") for _ in range(8)), "en") for i in range(150)]
    half = " ".join(rnd.choice(words) + " " + "".join(rnd.choice("bcdfghjkpqxz") for _ in range(3)) for _ in range(40))
    docs = spark.createDataFrame([*rows, (5000, half, "en")], "doc_id bigint, text string, lang string")
    trusted = docs.where("doc_id < 5000").select("doc_id")
    found = {r.doc_id: r for r in kneser_ney.classify_quality(docs, trusted).collect()}
    assert found[1000].threshold > found[5000].perplexity > found[0].threshold
    assert not found[5000].kept and sum(found[i].kept for i in range(300)) > 290


def test_tokenizer_takes_a_large_batch_in_small_parts():
    taken = []
    texts = (taken.append(i) or "word " * 2000 for i in range(1000))
    parts = byte_bpe._slices(texts)
    first = next(parts)
    assert len(taken) == len(first) and sum(map(len, first)) < 1_100_000
    assert len(first) + sum(map(len, parts)) == 1000
