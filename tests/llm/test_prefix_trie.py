"""Prefix trie and tree contraction against plain Python.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from railyard.llm.prefix_trie import prefix_trie
from railyard.llm.tree_contraction import subtree_totals


def plain_trie(conversations: dict) -> list:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path],
         saved[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, convs in members.items())


def test_trie_matches_plain_python(spark):
    rnd = random.Random(5)
    conversations = {}
    for conv in range(60):
        conversations[conv] = [(rnd.choice(["user", ""]), rnd.choice(["hi", "é" * 9, ""])) for _ in range(rnd.randrange(5))]
    conversations[100] = conversations[101] = [("user", f"turn {i}") for i in range(40)]
    rows = [(c, i if i else None, r or None, t or None, 5) for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to nobody", 5))
    rnd.shuffle(rows)
    schema = "conv_id bigint, turn bigint, role string, text string, depth int"
    ids = spark.createDataFrame([(c,) for c in conversations], "id bigint")
    found = prefix_trie(spark.createDataFrame(rows, schema), ids)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain_trie(conversations)
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_subtree_totals_of_chains_stars_and_several_roots(spark):
    parents = {0: None, 200: None, 300: None}
    parents |= {i: i - 1 for i in range(1, 100)} | {i: 200 for i in range(201, 260)} | {500: 50, 501: 500}
    want = dict.fromkeys(parents, 0)
    for node in parents:
        at = node
        while at is not None:
            want[at] += node + 1
            at = parents[at]
    tree = spark.createDataFrame([(n, p, n + 1) for n, p in parents.items()], "node bigint, parent bigint, size bigint")
    assert {r.node: r["size"] for r in subtree_totals(tree, ["size"]).collect()} == want
