"""Near duplicates by SimHash fingerprints and a grid over segment bit counts.

A fingerprint's 64 bits are cut into 32 segments of two bits; the bit counts of
the segments place it in a 32-dimensional grid.  The Manhattan distance between
two such points never exceeds the number of differing bits.  The dimensions are
dealt into ``max_distance + agree`` groups, so two fingerprints within the distance
agree on at least ``agree`` whole groups: joining on every choice of so many groups
brings each such pair together in at least one grid cell.  More rows ask for more
agreeing groups, which keeps cells small; no pair is lost by any choice.  Within a
cell the Manhattan distance rules out most candidates, and the exact bit distance
decides on the rest.

Equal fingerprints are collapsed first, and a cell reports only the links that
span its connected fingerprints, so a crowd of near copies costs about its size
and not its square.  No link between different groups is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.components import connected_components
from railyard.llm.tables import keep_rows, stored

SEED = 42
BLOCK = 1 << 16
CELL_ROWS = 16
ODD_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        hashes = np.fromiter((digest(next(grams), SEED) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > n, bitorder="little")
    return int(packed.view(np.int64)[0])


def text_mark(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, mark, fingerprint bigint) of every row; the mark is a hash of the whole text."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(prints, pa.int64())], names=["id", "mark", "fingerprint"]
            )

    picked = docs.select(F.col(id_col).cast("bigint").alias("id"),
                         F.col(text_col).cast("string").alias("text"), text_mark(text_col).alias("mark"))
    return picked.mapInArrow(run, "id bigint, mark bigint, fingerprint bigint")


def agreeing_groups(rows: int, max_distance: int) -> int:
    """How many groups cells agree on, so that a cell of ``rows`` random fingerprints stays small.

    A segment's count carries 1.5 bits, all 32 together 48.
    """
    for agree in range(2, 32 - max_distance):
        if rows <= CELL_ROWS * 2 ** (48 * agree / (max_distance + agree)):
            return agree
    return 32 - max_distance


def _cells(max_distance: int, agree: int):
    """Grid cells of the column ``fingerprint``: an array of (choice of groups, counts)."""
    groups = np.array_split(np.arange(32), max_distance + agree)
    low = F.expr("fingerprint & 6148914691236517205L")
    high = F.expr("shiftrightunsigned(fingerprint, 1) & 6148914691236517205L")
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    cells = []
    for choice, chosen in enumerate(combinations(groups, agree)):
        mask = sum(3 << (2 * int(s)) for s in np.concatenate(chosen))
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        cells.append(F.struct(F.lit(choice).alias("choice"),
                              counts.bitwiseAND(F.lit(signed)).alias("counts")))
    return F.array(*cells)


def segment_points(prints: np.ndarray) -> np.ndarray:
    """Each segment's bit count in unary (00, 01, 11): differing bits of two points are their Manhattan distance."""
    low, high = prints & ODD_BITS, (prints >> np.uint64(1)) & ODD_BITS
    return (low | high) | ((low & high) << np.uint64(1))


def spanning_links(prints: np.ndarray, nodes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links within ``limit`` bits that connect all that is connected, one fewer than each group."""
    links = []
    points = segment_points(prints)
    while len(prints) > 1:
        queue = [(prints[0], points[0], nodes[0])]
        prints, points, nodes = prints[1:], points[1:], nodes[1:]
        while queue and len(prints):
            at, place, node = queue.pop()
            near = np.flatnonzero(np.bitwise_count(points ^ place) <= limit)
            near = near[np.bitwise_count(prints[near] ^ at) <= limit]
            if len(near):
                hits = nodes[near].tolist()
                links += [(int(node), h) for h in hits]
                queue += zip(prints[near], points[near], hits)
                rest = np.ones(len(prints), bool)
                rest[near] = False
                prints, points, nodes = prints[rest], points[rest], nodes[rest]
    return links


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links that connect the distinct values of ``fingerprint``."""
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must lie between 0 and 14")

    def run(batches):
        held: list[tuple] = []  # pieces of the cell that the next batch may continue
        for batch in batches:
            part = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(part[0]):
                continue
            new = (np.diff(part[0]) != 0) | (np.diff(part[1]) != 0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            same = held and held[0][0][0] == part[0][0] and held[0][1][0] == part[1][0]
            if same and len(starts) == 1:
                held.append(part)
                continue
            if held:
                ended = held + [tuple(x[: starts[1]] for x in part)] if same else held
                whole = tuple(np.concatenate(x) for x in zip(*ended))
                yield links_of(whole, np.array([0, len(whole[0])]))
            held = [tuple(x[starts[-1]:] for x in part)]
            yield links_of(part, starts[1:] if same else starts)
        if held:
            whole = tuple(np.concatenate(x) for x in zip(*held))
            yield links_of(whole, np.array([0, len(whole[0])]))

    def links_of(part: tuple, starts: np.ndarray):
        found = []
        sizes = np.diff(starts)
        for at in np.flatnonzero(sizes > 1):
            cell = slice(starts[at], starts[at] + sizes[at])
            found += spanning_links(part[2][cell].view(np.uint64), part[2][cell], max_distance)
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                          names=["a", "b"])

    agree = agreeing_groups(prints.count(), max_distance)
    cells = prints.select(F.explode(_cells(max_distance, agree)).alias("c"), "fingerprint")
    return (
        cells.select("c.choice", "c.counts", "fingerprint")
        .repartition("choice", "counts").sortWithinPartitions("choice", "counts")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> DataFrame:
    """(id, mark, fingerprint, group, component_id) of every row; a group is named by one of its fingerprints."""
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "prints")
    components = connected_components(near_links(prints.select("fingerprint"), max_distance))
    grouped = stored(prints.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "fingerprint").alias("group"), "least"), "groups")
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(grouped.drop("least").join(named, "group"), F.col("fingerprint") == F.col("_print"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One row per input row: id, fingerprint (hex), component_id.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links reach.  Null and empty texts
    have fingerprint zero and link like any other.  Ids are integers; a row
    without an id gets the smallest id of its group, or null where none has one.
    """
    return _grouped(docs, id_col, text_col, shingle, max_distance).select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Different texts that share an id count as different rows.  A row without an id
    stays only where its group has none with one.
    """
    found = _grouped(docs, id_col, text_col, shingle, max_distance)
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")).alias("best")
    kept = found.groupBy("group").agg(best)
    return keep_rows(docs, kept.select("best.id", "best.mark"), text_mark(text_col), id_col)
