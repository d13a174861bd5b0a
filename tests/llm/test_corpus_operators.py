"""Corpus operators against plain-Python versions on small, odd tables.

All texts are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from railyard.llm import byte_bpe, digest_tree, licenses, mixture, quality_ratio, simhash, url_filter, warc
from railyard.llm.components import connected_components

ODD = [(1, None, None), (2, "", ""), (3, "Same Text", "a"), (4, "same text", "a"), (5, "same text", "a"),
       (5, "same text", "a"), (6, "É same", "b"), (7, "é same", "b"), (8, "word " * 3000, "b")]


def test_exact_duplicates_keep_one_row_of_equal_texts(docs_of):
    rows = digest_tree.exact_duplicates(docs_of(ODD), runs=5, fan_in=2).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[3].keep_id, by_id[3].group_size, by_id[3].kept) == (5, 4, False)
    assert sum(r.kept for r in rows if r.doc_id == 5) == 1
    assert by_id[1].keep_id == 2 and by_id[6].keep_id == 6 and by_id[7].keep_id == 7
    assert by_id[3].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert digest_tree.exact_duplicates(docs_of([])).count() == 0


def test_near_duplicates_match_brute_force(docs_of):
    rnd = random.Random(3)
    base = [" ".join(rnd.choice("abcdefghij") * 3 + str(rnd.randrange(50)) for _ in range(120)) for _ in range(6)]
    rows = list(ODD[:5])
    for i in range(60):
        words = rnd.choice(base).split()
        words[rnd.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words), "a"))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs_of(rows)).collect()}
    prints = {d: simhash.fingerprint(t, 4) & (2**64 - 1) for d, t, _ in rows}
    assert all(found[d].fingerprint == f"{p:016x}" for d, p in prints.items())
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert {d: r.component_id for d, r in found.items()} == group
    assert simhash.drop_near_duplicates(docs_of(rows)).count() == len(set(group.values()))


def test_spanning_links_connect_a_dense_crowd_with_few_links():
    prints = np.array([1 << i | 1 << j for i in range(20) for j in range(i)], dtype=np.uint64)
    links = simhash.spanning_links(prints, np.arange(len(prints)), 4)
    assert len(links) == len(prints) - 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_mixture_meets_its_targets(docs_of):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randrange(1, 90), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [(900, None, "a"), (901, " \n", "b")]
    found = mixture.mix_sources(docs_of(rows), shard_words=3000).collect()
    source = {r[0]: r[2] for r in rows}
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    for name in ("a", "b", "c", None):
        part = [r for r in found if source[r.doc_id] == name]
        assert sum(r["size"] for r in part) == part[0].source_size
        assert abs(sum(r.taken for r in part) - part[0].target) <= 16 * 5
    assert abs(sum({source[r.doc_id]: r.target for r in found}.values())
               - 1.5 * sum(r["size"] for r in found)) < 1e-6
    assert mixture.take_mixture(docs_of(rows)).columns == docs_of(rows).columns


def test_token_ids_equal_the_reference_encoder(docs_of):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*ODD[:8], (9, "a" * 2000 + "  \n\t x 漢字🙂 it's 12,5", "a"), (10, "<|endoftext|>", "a")]
    encoded = byte_bpe.decode(byte_bpe.encode(docs_of(rows), ranks), ranks).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_archives_store_equal_payloads_once(spark, scratch_dir):
    long = "x" * 120
    rows = [(3, "http://a/\r\nX: 1", long), (1, None, long), (2, "http://b", "short"), (4, "http://b", "short"),
            (5, "http://c", None), (6, "http://d", f"{long}\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = f"{scratch_dir}/archives"
    warc.write_archives(pages, path)
    found = {int(r.document_id): r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {3}
    assert (found[3].refers_to, found[3].payload_bytes) == ("1", 120)
    for i, _, html in rows:
        assert found[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()


def foreign_archive(path, records):
    """A made-up archive with one gzip member for each record, as crawlers write them."""
    with open(path, "wb") as out:
        for headers, block in records:
            lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
            out.write(gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n"))


def test_archives_of_other_writers_are_read_and_merged(spark, scratch_dir):
    http = {"Content-Type": "application/http; msgtype=response"}
    body = b"\xff\x00\r\n\r\nWARC/1.0\r\n\r\n" + b"y" * 200 + b"\r\n"
    head = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    foreign_archive(f"{scratch_dir}/one.warc.gz", [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<i>"}, b"software: x\r\n"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<b>", "WARC-Payload-Digest": "sha1:ABC", **http}, head + body),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<c>", "WARC-Payload-Digest": "sha1:ABC", **http}, head),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<d>", "WARC-Payload-Digest": "sha1:LOST"}, b""),
    ])
    foreign_archive(f"{scratch_dir}/two.warc.gz", [
        ({"warc-type": "resource", "warc-record-id": "<a>", "WARC-Target-URI": "http://a"}, body),
        ({"WARC-Type": "response", "WARC-Record-ID": "<e>", **http}, head),
    ])
    sources = [f"{scratch_dir}/one.warc.gz", f"{scratch_dir}/two.warc.gz"]
    read = {r.record_id: r for r in warc.read_archives(spark, sources).collect()}
    assert bytes(read["<b>"].payload) == body == bytes(read["<a>"].payload)
    assert read["<c>"].payload is None and bytes(read["<e>"].payload) == b"" and len(read) == 6

    warc.merge_archives(spark, sources, f"{scratch_dir}/merged")
    merged = warc.read_archives(spark, f"{scratch_dir}/merged")
    found = {r.document_id: r for r in warc.resolve_revisits(merged).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        "<a>": ("response", None, len(body)), "<b>": ("revisit", "<a>", len(body)),
        "<c>": ("revisit", "<a>", len(body)), "<d>": ("revisit", None, None), "<e>": ("response", None, 0)}
    assert found["<c>"].payload_digest == hashlib.sha256(body).hexdigest()


def test_a_cut_archive_is_an_error(spark, scratch_dir):
    path = f"{scratch_dir}/cut.warc.gz"
    with gzip.open(path, "wb") as out:
        out.write(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(spark, path).collect()


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    rows = [(i, f"https://host{i}.example.net/{'ads' if i % 2 else 'news'}/{i}") for i in range(60)]
    odd = [(100, None), (101, "no scheme"), (102, "http://A.Example.org/x?y"), (103, "http://notexample.org/x")]
    pages = spark.createDataFrame(rows + odd, "page_id bigint, url string")
    labelled = pages.where("page_id < 30").selectExpr("url", "int(page_id % 2) as blocked")
    rules = [url_filter.Rule("example.org", "/", "block"), url_filter.Rule("org", "/", "allow")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules, url_filter.UrlModel(labelled)).collect()}
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(30, 60))
    assert (found[102].host, found[102].rule, found[102].verdict) == ("a.example.org", "example.org/", "block")
    assert found[103].rule == "org/" and found[100].host == "" and found[101].path == ""


def test_license_places_and_labels(docs_of):
    rows = [(1, "Released under the MIT License. cc-by-nc, CC BY NC", "a"), (2, None, "a"),
            (3, "GNU General Public License, version 3", "a"), (4, "license " * 200, "a")]
    phrases = [licenses.phrase_signature("under the mit license", "mit"),
               licenses.phrase_signature("cc by nc", "cc-by-nc")]
    found = {r.doc_id: r for r in licenses.license_summary(docs_of(rows), phrases).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (3, 1, 8)
    assert found[1].base_labels == "cc-by-nc,mit"
    assert found[3].labels == "gpl-3" and found[3].n_base == 0
    assert found[2].n_words == 0 and found[4].labels == ""


def test_common_license_notices_are_labelled(docs_of):
    notices = {
        "Licensed under MIT": "mit",
        "Licensed under Apache 2.0": "apache-2",
        "released under GPLv3": "gpl-3",
        "the MIT and Apache licenses": "apache,mit",
        "Licensed under MIT or Apache-2.0.": "apache-2,mit",
        "CC0 1.0": "cc0",
        "Permission is hereby granted, free of charge, to any person": "free,mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "under the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        "The FreeBSD license": "bsd-2-clause",
        "Ein Zug mit Apache und BSD": "",
        "published by MIT Press": "",
    }
    rows = [(i, text, "a") for i, text in enumerate(notices)]
    long = " ".join(f"w{i}" for i in range(40))
    rows.append((100, f"x {long} y", "a"))
    phrases = [licenses.phrase_signature("free of charge", "free"), licenses.phrase_signature(long, "long")]
    found = {r.doc_id: r for r in licenses.license_summary(docs_of(rows), phrases).collect()}
    assert {text: found[i].labels for i, text, _ in rows[:-1]} == notices
    assert (found[6].base_labels, found[6].first_word) == ("free", 4)
    assert (found[100].base_labels, found[100].first_word) == ("long", 1)


def test_quality_figures_of_repeated_words(docs_of):
    eight = " ".join(f"w{i}" for i in range(8))
    rows = [(1, f"{eight} x {eight}", "a"), (2, None, "a"), (3, "a b\na b\n \n", "a"), (4, "z " * 40, "a")]
    docs = docs_of(rows)
    found = {r.doc_id: r for r in quality_ratio.judge_quality(docs, docs.limit(0), buckets=64).collect()}
    assert [found[i].n_repeat_words for i in (1, 2, 3, 4)] == [16, 0, 0, 40]
    assert found[3].n_dup_lines == 1 and found[4].base_failed
