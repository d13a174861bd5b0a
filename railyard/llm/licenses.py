"""Licence detection by ordered signature rules over words.

A rule is a regular expression for one phrasing of a licence.  Few texts hold
any licence, so rules run late: every rule names the anchor word that its
phrasing must hold, only the words around that one are looked at, and the rule
is tried only where one of its keywords stands among them.  Detections that lie within another one are
suppressed; of two with the same extent, the rule with the higher priority
stays.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tables import ascii_lower, stored, word_count

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BEFORE, AFTER = 16, 16
LICENSE = "license licence licenses licences"

# Licences by the words before "license": keyword, words, label, known versions.
TITLES = (
    ("mit", "mit", "mit", ()),
    ("expat", "expat", "mit", ()),
    ("apache", "apache(?: software)?", "apache", ("1", "2")),
    ("bsd", "bsd", "bsd", ()),
    ("bsd", "(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd", "bsd-2-clause", ()),
    ("freebsd", "freebsd", "bsd-2-clause", ()),
    ("bsd", "(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd|revised bsd", "bsd-3-clause", ()),
    ("isc", "isc", "isc", ()),
    ("general", "(?:gnu )?general public", "gpl", ("2", "3")),
    ("lesser", "(?:gnu )?lesser general public", "lgpl", ("2", "3")),
    ("library", "(?:gnu )?library general public", "lgpl", ("2",)),
    ("affero", "(?:gnu )?affero general public", "agpl", ("3",)),
    ("documentation", "(?:gnu )?free documentation", "gfdl", ("1",)),
    ("mozilla", "mozilla public", "mpl", ("1", "2")),
    ("eclipse", "eclipse public", "epl", ("1", "2")),
    ("boost", "boost software", "boost", ("1",)),
    ("artistic", "artistic", "artistic", ("1", "2")),
    ("zlib", "zlib", "zlib", ()),
    ("python", "python software foundation", "psf", ("2",)),
    ("academic", "academic free", "afl", ("2", "3")),
    ("open", "open software", "osl", ("2", "3")),
    ("font", "(?:sil )?open font", "ofl", ("1",)),
    ("database", "open database", "odbl", ("1",)),
    ("microsoft", "microsoft public", "ms-pl", ()),
    ("microsoft", "microsoft reciprocal", "ms-rl", ()),
    ("development", "common development and distribution", "cddl", ("1",)),
    ("common", "common public", "cpl", ("1",)),
    ("european", "european union public", "eupl", ("1",)),
    ("illinois", "university of illinois", "ncsa", ()),
    ("postgresql", "postgresql", "postgresql", ()),
    ("openssl", "openssl", "openssl", ()),
    ("php", "php", "php", ("3",)),
    ("zope", "zope public", "zpl", ("2",)),
    ("w3c", "w3c(?: software)?", "w3c", ()),
    ("cecill", "cecill", "cecill", ("2",)),
    ("creative", "creative commons", "cc", ()),
)
# Names that also stand without "license" in a notice: anchor word, words, label, known versions.
SHORT_NAMES = (
    ("mit", r"\|mit", "mit", ()),
    ("expat", r"\|expat", "mit", ()),
    ("apache", r"\|apache(?: software)?", "apache", ("1", "2")),
    ("bsd", r"\|bsd", "bsd", ()),
    ("bsd", r"(?:2|two) clause \|bsd|simplified \|bsd|\|bsd (?:2|two) clause", "bsd-2-clause", ()),
    ("bsd", r"(?:3|three) clause \|bsd|(?:new|modified|revised) \|bsd|\|bsd (?:3|three) clause", "bsd-3-clause", ()),
    ("isc", r"\|isc", "isc", ()),
    ("zlib", r"\|zlib", "zlib", ()),
    ("mpl", r"\|mpl", "mpl", ("1", "2")),
    ("epl", r"\|epl", "epl", ("1", "2")),
    ("cddl", r"\|cddl", "cddl", ("1",)),
    ("gfdl", r"\|gfdl", "gfdl", ("1",)),
    ("eupl", r"\|eupl", "eupl", ("1",)),
    ("ofl", r"(?:sil )?\|ofl", "ofl", ("1",)),
    ("odbl", r"\|odbl", "odbl", ("1",)),
    ("commons", r"creative \|commons", "cc", ()),
)
# A word of a list of licences, such as "MIT, BSD or Apache 2.0".
LISTED = (
    "(?:and|or|either|both|of|the|a|an|version|v?[0-9]|clause|two|three|new|simplified|modified|revised|dual"
    "|mit|expat|apache|software|bsd|isc|zlib|gnu|lesser|library|affero|general|public|mozilla|eclipse|boost"
    "|creative|commons|cc0?|by|[al]?gpl(?:v?[0-9])?|(?:mp|ep|cdd|gfd|eup|of|odb)l(?:v?[0-9])?|licen[sc]es?)"
)
# Sentences that only the text of a licence holds: anchor word, words, label.
BODIES = (
    ("hereby", r"permission is \|hereby granted free of charge", "mit"),
    ("redistribution", r"\|redistribution and use in source and binary forms", "bsd"),
    ("contributors", r"neither the name (?:[^ ]+ ){1,8}nor the names of its \|contributors", "bsd-3-clause"),
    ("distribute", r"permission to use copy modify and(?: or)? \|distribute this software for any purpose", "isc"),
)
GRANT = (
    "(?:licensed|released|distributed|available|published|provided|redistributed|covered|governed|made available)"
    " (?:to you )?(?:under|by|subject to)(?: the)?(?: terms(?: and conditions)? of(?: the)?)?"
)
CREATIVE = (("by", "by"), ("by sa", "by-sa"), ("by nd", "by-nd"), ("by nc", "by-nc"),
            ("by nc sa", "by-nc-sa"), ("by nc nd", "by-nc-nd"))
CREATIVE_NAMES = (
    ("attribution", "by"), ("attribution share ?alike", "by-sa"), ("attribution no ?deriv(?:ative)?s", "by-nd"),
    ("attribution non ?commercial", "by-nc"), ("attribution non ?commercial share ?alike", "by-nc-sa"),
    ("attribution non ?commercial no ?deriv(?:ative)?s", "by-nc-nd"),
)


class Signature(NamedTuple):
    """One rule; ``pattern`` has a bar before the anchor word and is matched at word ends.

    ``anchor`` and ``keyword`` list words: the barred one is one of the first,
    and at least one of the second stands near it or is it.  ``given`` are words
    that must stand before the pattern and do not belong to the place found.
    """

    anchor: str
    keyword: str
    pattern: str
    label: str
    priority: int
    confidence: float
    phrase: bool = False
    given: str = ""


def phrase_signature(words: str, label: str) -> Signature:
    """A fixed phrase, whose places are counted and whose label always stays."""
    parts = words.split()
    at = max(range(len(parts)), key=lambda i: len(parts[i]))
    pattern = " ".join([*parts[:at], "\\|" + parts[at], *parts[at + 1:]])
    return Signature(parts[at], parts[at], pattern, label, 0, 0.9, True)


def default_signatures() -> list[Signature]:
    """Several phrasings of every known licence and version."""
    found = []
    word = r"\|licen[sc]es?"
    published = "(?: as published by the free software foundation(?: either)?)?"
    for keyword, title, label, versions in TITLES:
        for version in ("", *versions):
            tail = f"{published} (?:version |v ?)?{version}" if version else ""
            name = f"{label}-{version}" if version else label
            named = f"(?:{title}) {word}{tail}"
            found += [
                Signature(LICENSE, keyword, f"{GRANT} {named}", name, 4, 0.98),
                Signature(LICENSE, keyword, f"(?:under|see|accept|agree to) (?:the )?(?:terms of the )?{named}",
                          name, 3, 0.9),
                Signature(LICENSE, keyword, f"(?:copy of|text of|full|permissive) (?:the )?{named}", name, 2, 0.7),
                Signature(LICENSE, keyword, named, name, 1, 0.6),
            ]
            short = f"{label} {version}".strip().replace("-", " ")
            found.append(Signature(LICENSE, "spdx", rf"spdx {word} identifier {short}", name, 5, 1.0))
    # The place is only the name itself, so that the names of a list do not suppress each other.
    granted = f"(?:licensed|released|distributed) under (?:{LISTED} )*"
    for anchor, title, label, versions in SHORT_NAMES:
        for version in ("", *versions):
            tail = f" (?:version |v ?)?{version}" if version else ""
            name = f"{label}-{version}" if version else label
            found += [
                Signature(anchor, "licensed released distributed", f"(?:{title}){tail}", name, 2, 0.8, given=granted),
                Signature(anchor, LICENSE, f"(?:{title}){tail}(?=(?: {LISTED})* licen[sc]es? )", name, 1, 0.6),
            ]
    for short, label in CREATIVE:
        found.append(Signature("cc", "cc", rf"\|cc {short}", f"cc-{label}", 2, 0.8))
        found.append(Signature("cc", "cc", rf"{GRANT} \|cc {short}(?: [1-4] [05])?", f"cc-{label}", 4, 0.98))
    for name, label in CREATIVE_NAMES:
        found.append(Signature("commons", "creative", rf"creative \|commons {name}", f"cc-{label}", 3, 0.9))
    found.append(Signature("cc0", "cc0", r"\|cc0", "cc0", 2, 0.8))
    found.append(Signature("commons", "zero", r"creative \|commons zero", "cc0", 3, 0.9))
    for short in ("gpl", "lgpl", "agpl"):
        found.append(Signature(short, short, rf"(?:gnu )?\|{short}", short, 2, 0.8))
    for short in ("gpl", "lgpl", "agpl", "mpl", "epl", "eupl"):
        for version in ("1", "2", "3"):
            joined = f"{short}v{version} {short}{version}"
            found.append(Signature(joined, joined, rf"(?:gnu )?\|{short}v?{version}", f"{short}-{version}", 2, 0.8))
            if short.endswith("gpl"):
                found.append(Signature(short, short, rf"(?:gnu )?\|{short} (?:version |v ?)?{version}",
                                       f"{short}-{version}", 2, 0.8))
    for anchor, words, label in BODIES:
        found.append(Signature(anchor, anchor, words, label, 3, 0.9))
    found.append(Signature("reserved", "rights", r"all rights \|reserved", "all-rights-reserved", 2, 0.8))
    found.append(Signature("domain", "public", r"(?:in|into|to) the public \|domain", "public-domain", 2, 0.7))
    return found


def _signature_table(spark: SparkSession, signatures: Sequence[Signature]) -> DataFrame:
    """The rules as a table made of one constant, one row per rule and anchor word."""
    kind = ("array<struct<anchor:array<string>,keyword:array<string>,pattern:string,label:string,priority:int,"
            "confidence:double,phrase:boolean,given:string>>")
    text = json.dumps([s._asdict() | {"anchor": s.anchor.split(), "keyword": s.keyword.split()} for s in signatures])
    rules = spark.range(1).select(F.inline(F.from_json(F.lit(text), kind)))
    return rules.withColumn("anchor", F.explode("anchor"))


def _contexts(parts, first, rules: Sequence[Signature]):
    """Structs (position, anchor, words around it) of the anchors that have a keyword of their rules near."""
    keywords: dict[str, set[str]] = {}
    for rule in rules:
        for anchor in rule.anchor.split():
            keywords.setdefault(anchor, set()).update(rule.keyword.split())
    near = F.create_map(*[part for anchor, words in sorted(keywords.items())
                          for part in (F.lit(anchor), F.array(*map(F.lit, sorted(words))))])
    # A fixed phrase may be longer than the usual surroundings.
    longest = max([len(r.pattern.split()) for r in rules if r.phrase], default=0)
    before, after = max(BEFORE, longest), max(AFTER, longest)

    def around(i):
        start = F.greatest(i - before, first)
        return F.struct(
            (i - first).cast("bigint").alias("position"), F.get(parts, i).alias("anchor"),
            (i - start).alias("lead"), F.slice(parts, start + 1, i - start + 1 + after).alias("words"))

    places = F.filter(F.sequence(first, F.size(parts) - 1), lambda i: F.get(parts, i).isin(*keywords))
    return F.filter(F.transform(places, around), lambda c: F.arrays_overlap(c["words"], near[c["anchor"]]))


def scan_licenses(docs: DataFrame, signatures: Sequence[Signature] | None = None,
                  phrases: Sequence[Signature] = (), id_col: str = "doc_id",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Texts (row, id, n_words) and detections (row, label, start, stop, phrase, kept, confidence).

    Words are runs of letters and digits with A-Z lower-cased, numbered from 0;
    ``stop`` is the last word of a detection.  ``kept`` is false for suppressed
    detections.  A null text is empty.  ``phrases`` are tried besides the
    ``signatures``.
    """
    rules = [*(default_signatures() if signatures is None else signatures), *phrases]
    spark = docs.sparkSession
    split = docs.select(F.col(id_col).alias("id"),
                        F.split(ascii_lower(F.col(text_col)), BETWEEN_WORDS).alias("parts"))
    first = F.when(F.element_at("parts", 1) == "", 1).otherwise(0)
    texts = stored(
        split.select(
            "id", F.monotonically_increasing_id().alias("row"),
            word_count(F.col("parts")).cast("bigint").alias("n_words"),
            _contexts(F.col("parts"), first, rules).alias("contexts"),
        ),
        "license-contexts",
    )
    places = texts.select("row", F.inline("contexts")).select(
        "row", "position", "anchor", "words",
        F.concat(F.lit(" "), F.array_join(F.concat(
            F.slice("words", F.lit(1), F.col("lead")),
            F.array(F.concat(F.lit("|"), "anchor")),
            F.slice("words", F.col("lead") + 2, F.size("words")),
        ), " "), F.lit(" ")).alias("text"),
    )
    match = F.expr("regexp_extract(text, concat('(?<= )', given, '(', pattern, ')(?= )'), 1)")

    def spaces(text):
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    found = (
        places.join(F.broadcast(_signature_table(spark, rules)), "anchor")
        .where(F.arrays_overlap("words", "keyword"))
        .withColumn("match", match).where("match <> ''")
        .withColumn("lead", F.substring_index("match", "|", 1))
        .withColumn("start", F.col("position") - spaces(F.col("lead")))
        .withColumn("stop", F.col("start") + spaces(F.col("match")))
    )
    order = Window.partitionBy("row").orderBy("start", F.desc("stop"), F.desc("priority"), "label")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rated = found.where("not phrase").withColumn("kept", F.coalesce(reach < F.col("stop"), F.lit(True)))
    columns = ["row", "label", "start", "stop", "phrase", "kept", "confidence"]
    fixed = found.where("phrase").withColumn("kept", F.lit(True))
    return texts.select("row", "id", "n_words"), rated.select(*columns).unionByName(fixed.select(*columns))


def license_summary(docs: DataFrame, phrases: Sequence[Signature], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its licence labels and the places of the fixed phrases.

    Columns: id, n_words, n_base (phrase places), first_word, last_word (their
    smallest and largest start, else null), base_labels, labels (sorted, comma-
    joined, empty without any) and score, the highest confidence (0 without any).
    """
    texts, found = scan_licenses(docs, phrases=phrases, id_col=id_col, text_col=text_col)
    start = F.when(F.col("phrase"), F.col("start"))

    def joined(label):
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    sums = found.groupBy(F.col("row").alias("of")).agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined(F.when(F.col("kept"), F.col("label"))).alias("labels"),
        F.max(F.when(F.col("kept"), F.col("confidence"))).alias("score"),
    )
    return texts.join(sums, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
