"""Corpus jobs over whole tables with odd rows, against plain loops."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from railyard.llm import jobs

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def selected(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_archived_pages(spark, folder):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in table(folder, "pages")]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    want = Counter()
    for page, payload in pages:
        again = len(payload) >= 100 and first[payload] != page
        want[page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
             first[payload] if again else None] += 1
    assert selected(jobs.archive_pages(spark, folder),
                    "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_license_phrases(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = Counter()
    for r in table(folder, "documents"):
        words = LETTERS.findall((r["text"] or "").translate(UPPER))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want[r["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in places}))] += 1
    assert selected(jobs.license_labels(spark, folder),
                    "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_quality_figures(spark, folder):
    want = Counter()
    for r in table(folder, "documents"):
        text = r["text"] or ""
        words, lines, seen = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)], defaultdict(list)
        for i in range(len(words) - 7):
            seen[tuple(words[i:i + 8])].append(i)
        repeated = len({i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)})
        want[r["doc_id"], len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
             len(lines) - len(set(lines)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)] += 1
    found = jobs.quality_verdicts(spark, folder)
    assert selected(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed") == want
    assert found.where("base_failed and kept").isEmpty()


def test_url_rules(spark, folder):
    want = Counter()
    for r in table(folder, "pages"):
        host, path = "", ""
        if "://" in (r["url"] or ""):
            rest = r["url"].split("://", 1)[1]
            end = re.search(r"[/?#]|\Z", rest).start()
            host, path = rest[:end].translate(UPPER), re.split(r"[?#]", rest[end:], maxsplit=1)[0]
        fitting = [rule for rule in jobs.URL_RULES
                   if (host == rule.host or host.endswith(f".{rule.host}")) and path.startswith(rule.path)]
        best = max(fitting, key=lambda rule: len(rule.host + rule.path), default=None)
        want[r["page_id"], host, path, best and best.host + best.path, best and best.verdict] += 1
    found = jobs.url_verdicts(spark, folder)
    assert set(r[0] for r in found.select("verdict").distinct().collect()) <= {"allow", "block"}
    assert selected(found.selectExpr("page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"),
                    "page_id", "host", "path", "rule", "verdict") == want


def test_groups_of_equal_texts(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "documents"):
        groups[(r["text"] or "").translate(UPPER)].append(r["doc_id"])
    want = Counter((doc, max(docs), len(docs), doc == max(docs), hashlib.sha256(text.encode()).hexdigest())
                   for text, docs in groups.items() for doc in docs)
    assert selected(jobs.exact_duplicate_groups(spark, folder),
                    "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want
