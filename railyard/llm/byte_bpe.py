"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is split by the tokenizer's pattern.  The distinct pieces of a slice of
texts are encoded together: pieces of similar length form a padded matrix of
token ids, and in every round each row merges its leftmost pair of minimum
rank.  Pair ranks come from a hash table; finished rows leave the matrix.  The
ids of a text are then gathered from those of its words, which are remembered
up to a fixed number.

A matrix row costs the square of its length, so pieces of more than
``MATRIX_BYTES`` bytes (long runs without a break) are merged with a heap
instead, which gives the same ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
MATRIX_BYTES = 512
MATRIX_CELLS = 1 << 20
SLICE_CHARS = 1 << 20
SLICE_TOKENS = 1 << 18
KNOWN_CHUNKS = 1 << 19
START = "\ud800"  # marks a text's first chunk; no valid text holds it


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: base64 token bytes and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs ``order`` of ``flat``, one after the other."""
    sizes = lengths[order]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts[order] - ends + sizes, sizes) + np.arange(ends[-1])]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, pairs: dict[int, int]):
        size = 1 << max(4, (4 * len(pairs)).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys = np.full(size, -1, dtype=np.int64)
        self.merged = np.full(size, NO_RANK, dtype=np.int32)
        left = np.fromiter(pairs.keys(), np.int64, len(pairs))
        ids = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(left)
        while len(left):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.merged[slots[put]] = left[put], ids[put]
            rest = np.ones(len(left), dtype=bool)
            rest[put] = False
            left, ids, slots = left[rest], ids[rest], (slots[rest] + 1) & int(self.mask)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) & self.mask).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``NO_RANK`` where a pair does not merge or has padding."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.merged[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(self.mask)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class ByteBPE:
    """Encoder and decoder for one table of ranks; token ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.singles = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs, self.table = pairs, PairTable(pairs)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.loose, self.cut = regex.compile(r" (?!\S)"), regex.compile(r"(?= \S)")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Heap-ordered merging of one long piece."""
        ids = self.singles[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get = self.pairs.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:]))
                if (r := get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else len(ids)
            if j >= len(ids) or ids[j] != b:
                continue  # one side has merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (r := get(ids[x] << 32 | ids[y])) is not None:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([x for x in ids if x >= 0], dtype=np.int32)

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Merge pieces of similar length in one matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)
        inside = np.arange(width + 1) < lengths[:, None]
        ids[inside] = self.singles[np.frombuffer(b"".join(pieces), np.uint8)]
        pair = self.table.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            at = pair.argmin(axis=1)
            line = np.arange(len(rows))
            best = pair[line, at]
            done = best == NO_RANK
            if done.any():
                for k in np.flatnonzero(done):
                    out[rows[k]] = ids[k, : lengths[k]].copy()
                keep = ~done
                rows, lengths, at, best = rows[keep], lengths[keep], at[keep], best[keep]
                if not len(rows):
                    break
                width = int(lengths.max())
                ids, pair = ids[keep, : width + 1], pair[keep, :width]
                line = np.arange(len(rows))
            later = np.arange(width) > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[line, at] = best
            pair[:, :-1] = np.where(later[:, :-1], pair[:, 1:], pair[:, :-1])
            pair[:, -1] = NO_RANK
            lengths -= 1
            pair[line, at] = self.table.lookup(ids[line, at], ids[line, at + 1])
            left = np.flatnonzero(at > 0)
            pair[left, at[left] - 1] = self.table.lookup(ids[left, at[left] - 1], ids[left, at[left]])
        return out

    def _merge_distinct(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each of some distinct pieces."""
        out: list = [None] * len(pieces)
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for at, piece in enumerate(pieces):
            raw = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(raw)
            if whole is not None:
                out[at] = np.array([whole], dtype=np.int32)
            elif len(raw) > MATRIX_BYTES:
                out[at] = self._merge_long(raw)
            else:
                step = 1 << max(0, len(raw).bit_length() - 3)
                buckets.setdefault(-(-len(raw) // step) * step, []).append((at, raw))
        for width, found in buckets.items():
            rows = max(1, MATRIX_CELLS // width)
            for start in range(0, len(found), rows):
                part = found[start : start + rows]
                for (at, _), ids in zip(part, self._merge_rows([raw for _, raw in part])):
                    out[at] = ids
        return out

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks to the table of known ones."""
        places: dict[str, int] = {}
        number, order, counts = places.setdefault, [], []
        for chunk in chunks:
            pieces = self.pattern.findall(chunk[1:] if chunk[:1] == START else " " + chunk)
            counts.append(len(pieces))
            order += [number(p, len(places)) for p in pieces]
        ids = self._merge_distinct(list(places)) or [np.zeros(0, np.int32)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        order = np.array(order, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        cuts = ends[np.concatenate([[0], np.cumsum(counts)])]
        flat = _gather(np.concatenate(ids), np.cumsum(lengths) - lengths, lengths, order)
        self.starts = np.concatenate([self.starts, cuts[:-1] + len(self.flat)])
        self.lengths = np.concatenate([self.lengths, np.diff(cuts)])
        self.flat = np.concatenate([self.flat, flat])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def _chunks(self, text: str) -> list[str]:
        """Cut a text before each space that a word follows.

        The pattern never matches across such a place, so the chunks can be
        split on their own.  All but the first are given without that space.
        """
        if self.loose.search(text):
            first, *rest = self.cut.split(text)
            return [START + first, *(x[1:] for x in rest)]
        chunks = text.split(" ")
        chunks[0] = START + chunks[0]
        return chunks

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than texts) and the ids of all texts in a row."""
        chunks, counts = [], [0]
        for text in texts:
            chunks += self._chunks(text)
            counts.append(len(chunks))
        new = list({c for c in chunks if c not in self.known})
        if len(self.known) + len(new) > KNOWN_CHUNKS:
            self._forget()
            new = list(set(chunks))
        if new:
            self._learn(new)
        order = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        ends = np.concatenate([[0], np.cumsum(self.lengths[order])])
        return ends[counts], _gather(self.flat, self.starts, self.lengths, order)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and bytes of the texts whose ids lie between ``offsets``."""
        ends = np.concatenate([[0], np.cumsum(self.token_lengths[ids])])
        return ends[offsets], _gather(self.token_bytes, self.token_starts, self.token_lengths, ids)


def _slices(texts: Iterable[str]):
    """Consecutive parts of about ``SLICE_CHARS`` characters, whole texts each.

    Texts are taken only as parts need them, so a batch is never held as a whole a second time.
    """
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _with_column(df: DataFrame, source: str, out: str, kind, convert) -> DataFrame:
    """Add column ``out``, made from each batch of ``source`` by ``convert``, in one pass."""
    if out in df.columns:
        raise ValueError(f"column {out} exists already")
    at = df.columns.index(source)

    def run(batches):
        for batch in batches:
            for made in convert(batch, batch.column(at)):
                yield made

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(out, kind, True)]))


def encode(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
           out: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of ``text_col`` as an array column.

    Special tokens are ordinary text.  A null or empty text has an empty array.
    The ranks (one small vocabulary) are broadcast to the executors.
    """
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks, "pattern": pattern})

    def convert(batch, texts):
        coder = _coder(shared)
        start = 0
        for part in _slices(t.as_py() or "" for t in texts):
            offsets, ids = coder.encode(part)
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            rows = batch.slice(start, len(part))
            start += len(part)
            yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*batch.schema.names, out])

    return _with_column(df, text_col, out, ArrayType(IntegerType()), convert)


def decode(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
           out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``ids_col`` stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks, "pattern": PATTERN})

    def convert(batch, column):
        coder = _coder(shared)
        sizes = np.array([0 if n is None else n for n in pc.list_value_length(column).to_pylist()])
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ids = column.flatten().to_numpy(zero_copy_only=False)
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_TOKENS, "right")) - 1)
            offsets, raw = coder.decode(ends[start : stop + 1] - ends[start], ids[ends[start] : ends[stop]])
            made = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), stop - start, [None, pa.py_buffer(offsets), pa.py_buffer(raw)]
            ).cast(pa.binary())
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([*rows.columns, made], names=[*batch.schema.names, out])
            start = stop

    return _with_column(df, ids_col, out, BinaryType(), convert)


def _coder(shared) -> ByteBPE:
    """The encoder for a broadcast vocabulary.

    It is kept beside the vocabulary, which lives as long as the worker process.
    """
    slot = shared.value
    if "coder" not in slot:
        slot["coder"] = ByteBPE(slot["ranks"], slot["pattern"])
    return slot["coder"]


def token_digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, ids_sha256, decoded_sha256.

    The digests are those of the decimal ids joined by a space and of the bytes
    decoded from them, which equal the text's own.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    encoded = encode(texts, ranks, "_text", "_ids").select(id_col, "_ids")
    joined = F.array_join(F.col("_ids").cast("array<string>"), " ")
    hashed = encoded.select(id_col, F.size("_ids").cast("bigint").alias("n_tokens"),
                            F.sha2(joined, 256).alias("ids_sha256"), "_ids")
    return decode(hashed, ranks, "_ids", "_bytes").select(
        id_col, "n_tokens", "ids_sha256", F.sha2("_bytes", 256).alias("decoded_sha256")
    )
