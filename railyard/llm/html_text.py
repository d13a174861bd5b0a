"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words, which score positive, and tags, which score
negative.  One linear scan finds the contiguous run with the highest sum.  The
weights are the log odds of each kind of word and tag between the content and the
rest of labelled pages: those whose publishers mark the content with an ``article``
or ``main`` element.  The run is then widened to the marked element that it starts or
ends in, if there is one.

Navigation, headers, footers, sidebars, forms and the like are known by their
elements, roles, class names or ids.  Their words neither score nor become part of
the text, wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
OPENS = set("!?/abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "svg", "math"}
# Elements inside a line of text; all others separate words.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that hold others and are closed by their own end tag.
HOLDERS = {"article", "aside", "blockquote", "button", "details", "dialog", "div", "dl", "fieldset", "figure", "footer",
           "form", "header", "main", "menu", "nav", "ol", "section", "select", "table", "ul"}
CONTENT = {"article", "main"}
BOILERPLATE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu"}
# Words of class names, ids and roles that mark what is not content.
HINTS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
         "cookie", "cookies", "consent", "notice", "notices", "sidebar", "complementary", "menu", "nav", "navbar",
         "navigation", "breadcrumb", "breadcrumbs", "pagination", "comment", "comments", "disqus", "respond", "related",
         "share", "sharing", "social", "newsletter", "subscribe", "popup", "modal", "footer", "contentinfo", "search"}
READERS = {"comment", "comments", "disqus", "respond"}
# Words that make a class name say something about the layout around such a part.
LAYOUT = {"has", "with", "no", "without", "content", "layout"}

DEFAULT_TAG = -1.0
# Pages from few templates make odds extreme; no tag may outweigh a short paragraph.
LEAST_TAG = -3.0
DEFAULT_WEIGHTS = {"text": 1.0, "link": 0.1} | dict.fromkeys(
    ["p", "br", "b", "i", "em", "strong", "span", "h1", "h2", "h3", "h4", "blockquote", "code", "pre", "sub", "sup"], -0.1)


def _hints(attributes: str) -> set[str]:
    found = set()
    for groups in NAMED.findall(attributes):
        for name in "".join(groups).split():
            words = set(re.split(r"[-_:]|(?<=[a-z])(?=[A-Z])", name))
            words = {w.lower() for w in words}
            if not words & LAYOUT:
                found |= words & HINTS
    return found


class Page:
    """A page's tokens: (kind, text, kept), and the token ranges of its content elements.

    ``kind`` is ``text`` or ``link`` for words, else a tag's name.  Boilerplate
    is not kept.
    """

    def __init__(self, html: str):
        self.tokens: list[tuple[str, str, bool]] = []
        self.marked: list[tuple[int, int]] = []
        self._stack: list[tuple[str, str, int]] = []  # element, what it is, first token
        self._open: Counter = Counter()
        self._links = 0
        self._read(html)
        while self._stack:
            self._pop()

    def _pop(self) -> None:
        name, what, first = self._stack.pop()
        self._open[name] -= 1
        self._open["=" + what] -= 1
        if what == "content":
            self.marked.append((first, len(self.tokens)))

    def _text(self, text: str) -> None:
        if text and not text.isspace():
            self.tokens.append(("link" if self._links else "text", unescape(text), not self._dropping()))
        elif text:
            self.tokens.append(("", " ", True))

    def _dropping(self) -> bool:
        return self._open["=boilerplate"] + self._open["=readers"] > 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self._links = 1
        if name not in INLINE and self._stack and self._stack[-1][0] == "p":
            self._pop()
        if name in CONTENT and not self._open["=readers"]:
            # Content does not stand in menus or adverts: what is still open there was never closed.
            while self._open["=boilerplate"]:
                self._pop()
        hints = _hints(attributes) if attributes and name not in ("html", "body") else ()
        if name in HOLDERS or (hints and name == "p"):
            what = "other"
            if name in CONTENT:
                what = "other" if self._dropping() else "content"
            elif hints:
                what = "readers" if hints & READERS else "boilerplate"
            elif name in BOILERPLATE or (name == "header" and not self._open["=content"]):
                what = "boilerplate"
            self._stack.append((name, what, len(self.tokens)))
            self._open[name] += 1
            self._open["=" + what] += 1
        self.tokens.append((name, "" if name in INLINE else " ", True))

    def _end(self, name: str) -> None:
        if name == "a":
            self._links = 0
        if self._open[name] > 0:
            while self._stack[-1][0] != name:
                self._pop()
            self._pop()
        if name not in INLINE:
            self.tokens.append(("", " ", True))

    def _read(self, html: str) -> None:
        at, size, last, tag = 0, len(html), html.rfind(">"), TAG
        while at < size:
            start = html.find("<", at)
            if start < 0:
                self._text(html[at:])
                return
            if start > last and html[start + 1:start + 2] in OPENS:
                self._text(html[at:start])  # the page ends inside this tag
                return
            if html.startswith("<!--", start):
                self._text(html[at:start])
                stop = html.find("-->", start + 4)
                at = size if stop < 0 else stop + 3
                continue
            if html.startswith(("<!", "<?"), start):
                self._text(html[at:start])
                at = html.find(">", start) + 1
                continue
            found = tag.match(html, start)
            if found is None and tag is TAG and html[start + 1:start + 2].isalpha():
                # A quote that is never closed: from here on quotes have no meaning.
                tag = PLAIN_TAG
                found = tag.match(html, start)
            if found is None:
                self._text(html[at:start + 1])
                at = start + 1
                continue
            self._text(html[at:start])
            at = found.end()
            name = found[2].lower()
            if found[1]:
                self._end(name)
            elif name in RAW:
                if not found[3].endswith("/"):
                    close = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at)
                    at = close.end() if close else size
            else:
                self._start(name, found[3])

    def best_run(self, weights: dict[str, float]) -> tuple[int, int]:
        """Token range with the highest sum of weights, widened to the content elements it touches."""
        best, run, first, found = 0.0, 0.0, 0, (0, 0)
        for i, (kind, text, kept) in enumerate(self.tokens):
            if kind in ("text", "link"):
                run += weights[kind] * len(text.split()) if kept else 0.0
            elif kind:
                run += weights.get(kind, DEFAULT_TAG)
            if run <= 0:
                run, first = 0.0, i + 1
            elif run > best:
                best, found = run, (first, i + 1)
        start, stop = found
        if start < stop:
            # Marked elements end in order, so the first that fits is the innermost.
            start = next((a for a, b in self.marked if a <= found[0] < b), start)
            stop = next((b for a, b in self.marked if a < found[1] <= b), stop)
        return start, stop


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, white space collapsed; empty if there is none."""
    page = Page(html or "")
    start, stop = page.best_run(weights)
    return " ".join("".join(text for _, text, kept in page.tokens[start:stop] if kept).split())


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                  max_pages: int = 2000) -> dict[str, float]:
    """Weights of words and tags from pages that mark their content themselves.

    About ``max_pages`` pages are read, chosen by a hash of their ids.  Tags
    that these pages lack keep their default weight, and so do all without any
    such page.
    """
    share = min(1.0, max_pages / max(1, pages.count()))
    known = INLINE | HOLDERS | set(DEFAULT_WEIGHTS) | {"li", "td", "tr", "th", "dt", "dd", "img", "h5", "h6", "hr", "input"}

    def count(batches):
        for batch in batches:
            seen: Counter = Counter()
            for html in batch.column(0):
                page = Page(html.as_py() or "")
                if not page.marked:
                    continue
                inside = [False] * len(page.tokens)
                for a, b in page.marked:
                    inside[a:b] = [True] * (b - a)
                for (kind, text, kept), within in zip(page.tokens, inside):
                    if kind in known:
                        seen[kind, within and kept] += len(text.split()) if kind in ("text", "link") else 1
            kinds, within = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(within, pa.bool_()), pa.array(seen.values(), pa.int64())],
                names=["kind", "inside", "n"])

    chosen = pages.where(F.pmod(F.xxhash64(F.lit("labelled"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = chosen.select(html_col).mapInArrow(count, "kind string, inside boolean, n bigint").groupBy(
        "kind", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r.kind, r.inside): r.n for r in rows}
    kinds = {k for k, _ in counts}
    total = {side: sum(n for (_, s), n in counts.items() if s == side) + len(kinds) for side in (True, False)}
    weights = dict(DEFAULT_WEIGHTS)
    for kind in kinds:
        odds = math.log((counts.get((kind, True), 0) + 1) / total[True]) - math.log(
            (counts.get((kind, False), 0) + 1) / total[False])
        weights[kind] = max(odds, 0.1) if kind in ("text", "link") else min(max(odds, LEAST_TAG), -0.01)
    return weights


def extract_text(pages: DataFrame, weights: dict[str, float], id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text, n_chars.  A null or empty page has an empty text."""

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    picked = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, url string, text string, n_chars bigint").withColumnsRenamed(
        {"id": id_col, "url": url_col})
