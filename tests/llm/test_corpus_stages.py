"""What the deduplicating and mixing steps keep.  All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from railyard.llm import digest_tree, jobs, mixture, simhash


def kept(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in df.collect())


def test_texts_that_share_an_id_or_have_none_are_told_apart(docs_of):
    rows = [(1, "first text", "a"), (1, "second text", "a"), (1, "First Text", "a"), (2, "first text", "a"),
            (None, "no id", "a"), (None, "no id", "a"), (None, "another one", "a"), (3, None, "a"), (4, "", "a")]
    assert kept(digest_tree.drop_exact_duplicates(docs_of(rows))) == [
        (-1, "another one"), (-1, "no id"), (1, "second text"), (2, "first text"), (4, "")]
    near = kept(simhash.drop_near_duplicates(docs_of(rows)))
    assert near == [(-1, "another one"), (-1, "no id"), (1, near[2][1]), (1, "second text"), (3, "")]
    assert near[2][1].lower() == "first text"
    for empty in (digest_tree.drop_exact_duplicates(docs_of([])), simhash.drop_near_duplicates(docs_of([]))):
        assert empty.count() == 0 and empty.columns == docs_of([]).columns


def test_mixing_loses_no_source(docs_of):
    rnd = random.Random(6)
    rows = [(i, "word " * rnd.randrange(1, 400), rnd.choice("abc")) for i in range(200)]
    rows += [(1000, "word " * 30_000, "d"), (1001, "word " * 500, "e"), (1002, "", "f"), (1003, None, None)]
    docs = docs_of(rows)
    exact = {r.doc_id: r for r in mixture.mix_sources(docs).collect()}
    words, targets, largest = {}, {}, {}
    for doc, text, source in rows:
        targets[source], words[source] = exact[doc].target, 0
        largest[source] = max(largest.get(source, 0), exact[doc]["size"])
    copies = {}
    for row in mixture.take_mixture(docs).collect():
        words[row.source] += exact[row.doc_id]["size"]
        copies[row.doc_id] = copies.get(row.doc_id, 0) + 1
    assert {"d", "e", "f", None} <= {s for i, _, s in rows if i in copies}
    assert max(copies.values()) <= 2
    for source, target in targets.items():
        assert abs(words[source] - target) <= 2 * largest[source] + 16


def test_more_rows_agree_on_more_groups_and_lose_no_link(spark):
    rnd = random.Random(7)
    prints = {rnd.getrandbits(64) for _ in range(300)}
    for base in list(prints)[:150]:
        changed = base
        for bit in rnd.sample(range(64), rnd.randrange(1, 7)):
            changed ^= 1 << bit
        prints.add(changed)
    prints = sorted(prints)
    points = simhash.segment_points(np.array(prints, np.uint64))
    for _ in range(200):
        a, b = rnd.randrange(len(prints)), rnd.randrange(len(prints))
        counts = [[(p >> (2 * s) & 3).bit_count() for s in range(32)] for p in (prints[a], prints[b])]
        assert (int(points[a]) ^ int(points[b])).bit_count() == sum(abs(x - y) for x, y in zip(*counts))
    want = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4}
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint bigint")
    for agree in (2, 4):
        rows = table.select("fingerprint", simhash._cells(4, agree).alias("cells")).collect()
        cells = {r.fingerprint % 2**64: set(r.cells) for r in rows}
        assert all(cells[prints[a]] & cells[prints[b]] for a, b in want)
    assert [simhash.agreeing_groups(n, 4) for n in (10**3, 10**6, 10**7, 10**9)] == sorted(
        simhash.agreeing_groups(n, 4) for n in (10**3, 10**6, 10**7, 10**9))


def test_every_text_labelled_good_is_trusted(spark, scratch_dir, monkeypatch):
    good = 10_500
    ids = spark.range(good + 500).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "concat('made up text ', doc_id) as text").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = ids.selectExpr("doc_id", f"cast(doc_id < {good} as int) as quality")
    labels.union(labels.where("doc_id = 7")).write.parquet(f"{scratch_dir}/labels.parquet")
    monkeypatch.setattr(jobs.quality_ratio, "judge_quality", lambda docs, trusted: trusted)
    trusted = jobs.quality_verdicts(spark, scratch_dir)
    assert trusted.count() == good + 1 and trusted.where(f"doc_id >= {good}").isEmpty()
    assert trusted.where("doc_id = 7").count() == 2
