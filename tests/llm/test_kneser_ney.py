"""Perplexities against a plain model over whole characters.  All texts are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from railyard.llm import kneser_ney

PAD = "\0" * 4


def plain_model(texts):
    """Probability of a five-character string's last character, with modified Kneser-Ney smoothing."""
    levels = {5: Counter(t[i:i + 5] for t in (PAD + t for t in texts) for i in range(len(t) - 4))}
    for n in (4, 3, 2, 1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])
    discounts, contexts = {}, {}
    for n, counts in levels.items():
        have = Counter(counts.values())
        base = have[1] / (have[1] + 2 * have[2]) if have[1] else 0.0
        discounts[n] = [min(max(k - (k + 1) * base * have[k + 1] / have[k] if have[k] else k / 2, 0.1), k - 0.1)
                        for k in (1, 2, 3)]
        contexts[n] = defaultdict(list)
        for gram, count in counts.items():
            contexts[n][gram[:-1]].append(count)

    def probability(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        n = len(gram)
        lower, after = probability(gram[1:]), contexts[n].get(gram[:-1])
        if not after:
            return lower
        off = lambda count: discounts[n][min(count, 3) - 1]
        count = levels[n][gram]
        return ((count - off(count) if count else 0) + sum(map(off, after)) * lower) / sum(after)

    return probability


def test_perplexities_match_a_plain_model(spark):
    rnd = random.Random(4)
    # Characters that are 4,096 codes apart, and one beyond the first plane, must not be mixed up.
    words = ["abca", "中文字", "ab中", "席中", "\U0001f600x", "été", "a b"]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 30))) for _ in range(40)]
    docs = spark.createDataFrame([(i - 3, t, 1) for i, t in enumerate(texts)], "id int, text string, n int")
    trusted = kneser_ney.with_ids(docs, spark.createDataFrame([(i,) for i in range(-3, 27)], "doc bigint"), "id")
    assert sorted(r.id for r in trusted.collect()) == list(range(-3, 27))
    keys = kneser_ney.alphabet(trusted.select("text"))
    counts = kneser_ney.gram_counts(trusted.select("text"), keys)
    rated = kneser_ney.gram_probabilities(counts, kneser_ney.gram_counts(docs.select("text"), keys).select("gram"))
    found = {r.id: r for r in kneser_ney.perplexities(docs, rated, keys, "id", "text").collect()}
    probability = plain_model(texts[:30])
    for i, text in enumerate(texts):
        padded = PAD + text
        logs = [math.log(probability(padded[k:k + 5])) for k in range(len(text))]
        assert found[i - 3].n_chars == len(text)
        assert found[i - 3].perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)


def test_ids_of_any_type_select_documents(spark):
    docs = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "doc_id string, n int")
    kept = kneser_ney.with_ids(docs, spark.createDataFrame([("a",), ("z",)], "id string"), "doc_id")
    assert sorted(r.n for r in kept.collect()) == [1, 4]
