"""Perplexity under an interpolated modified Kneser-Ney model of characters.

The model is trained on trusted texts.  Its n-gram counts, continuation counts
and context sums are tables keyed by packed n-grams and sharded over the cluster;
joining them level by level gives the probability of every n-gram that any
document holds.  Documents are then scored against these probabilities in
shards of fixed size: each shard is broadcast in turn and every document adds up
what the shard knows, so neither texts nor their n-grams are shuffled for it.

Texts differ a lot in perplexity between languages, and short texts vary more than
long ones, so each language and length band has its own threshold, a quantile over
trusted texts that the model was not trained on.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import stored

ORDER = 5
BITS = 12
SHARD_GRAMS = 4_000_000
SLICE_CHARS = 1 << 21
BAND_TEXTS = 100


def alphabet(texts: DataFrame) -> np.ndarray:
    """Key of every character code: from 2 for the 4,094 most frequent characters of ``texts``, 1 for all others."""

    def run(batches):
        for batch in batches:
            for part in _slices([t or "" for t in batch.column(0).to_pylist()]):
                codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
                n = np.bincount(codes)
                seen = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], names=["code", "n"])

    counts = texts.select(texts.columns[0]).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(
        F.sum("n").alias("n"))
    rows = counts.where(F.col("code") != 0).orderBy(F.desc("n"), "code").limit((1 << BITS) - 2).collect()
    keys = np.ones(sys.maxunicode + 1, np.int16)
    keys[0] = 0
    keys[[r.code for r in rows]] = np.arange(2, len(rows) + 2)
    return keys


def packed_grams(texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams ending at each character of each text, and the texts' lengths.

    White space is collapsed.  A character takes 12 bits, its entry in ``keys``;
    what lies before a text's start is zero.
    """
    plain = [" ".join(t.split()) for t in texts]
    lengths = np.fromiter(map(len, plain), np.int64, len(plain))
    pad = "\0" * (ORDER - 1)
    raw = (pad + pad.join(plain)).encode("utf-32-le", "surrogatepass")
    codes = keys[np.frombuffer(raw, np.uint32)].astype(np.int64)
    grams = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
    for k in range(ORDER):
        grams = (grams << BITS) | codes[k : len(codes) - ORDER + 1 + k]
    inside = np.ones(len(grams), bool)
    ends = np.cumsum(lengths + ORDER - 1)[:-1] - (ORDER - 1)
    for k in range(ORDER - 1):
        inside[ends + k] = False
    return grams[inside], lengths


def _slices(texts: list[str]):
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def gram_counts(texts: DataFrame, keys: np.ndarray) -> DataFrame:
    """(gram, n) over the first column of ``texts``; null texts hold none."""

    def run(batches):
        for batch in batches:
            for part in _slices([t or "" for t in batch.column(0).to_pylist()]):
                grams, n = np.unique(packed_grams(part, keys)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n, pa.int64())], names=["gram", "n"])

    counted = texts.select(texts.columns[0]).mapInArrow(run, "gram bigint, n bigint")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts of one, two and more, from the counts of counts."""
    row = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    one, two = row[0], row[1]
    base = one / (one + 2 * two) if one else 0.0
    found = []
    for k in (1, 2, 3):
        value = k - (k + 1) * base * row[k] / row[k - 1] if row[k - 1] else k / 2
        found.append(min(max(value, 0.1), k - 0.1))
    return found


def gram_probabilities(trusted: DataFrame, wanted: DataFrame) -> DataFrame:
    """(gram, logp) for every gram of ``wanted``, from the counts (gram, n) of trusted texts."""
    levels = {ORDER: trusted}
    for n in range(ORDER - 1, 0, -1):
        # Lower orders count the different characters seen before an n-gram.
        suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * n) - 1))
        levels[n] = stored(levels[n + 1].groupBy(suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n")), "grams")
    known = max(1, levels[1].count()) + 1
    result = None
    for n in range(1, ORDER + 1):
        counts = levels[n]
        one, two, more = _discounts(counts)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        contexts = counts.groupBy(F.shiftright("gram", BITS).alias("context")).agg(
            F.sum("n").alias("total"), F.sum(off).alias("spare"))
        requests = wanted.select(F.col("gram").bitwiseAND(F.lit((1 << BITS * n) - 1)).alias("gram")).distinct()
        rated = (
            requests.withColumn("context", F.shiftright("gram", BITS))
            .join(counts.select("gram", "n", off.alias("off")), "gram", "left")
            .join(contexts, "context", "left")
        )
        lower = F.lit(1.0 / known)
        if result is not None:
            below = result.select(F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * (n - 1)) - 1))
            rated = rated.join(below, shorter == F.col("suffix"))
            lower = F.col("lower")
        seen = F.coalesce((F.col("n") - F.col("off")) / F.col("total"), F.lit(0.0))
        spare = F.coalesce(F.col("spare") / F.col("total"), F.lit(1.0))
        result = stored(rated.select("gram", (seen + spare * lower).alias("p")), "probabilities")
    return result.select("gram", F.log("p").alias("logp"))


def _hash_table(grams: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams sorted by the top bits of a hash, with the start of each hash's run."""
    bits = max(1, int(len(grams)).bit_length())
    slots = _slot(grams, bits)
    order = np.argsort(slots, kind="stable")
    starts = np.searchsorted(slots[order], np.arange((1 << bits) + 1)).astype(np.int32)
    return grams[order], np.append(values[order], 0).astype(np.float32), starts


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return ((grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _values(grams: np.ndarray, table: tuple) -> np.ndarray:
    """The value of each gram, 0 for those that the table lacks."""
    keys, values, starts = table
    slots = _slot(grams, int(len(starts) - 1).bit_length() - 1)
    at, stop = starts[slots], starts[slots + 1]
    out = np.zeros(len(grams), np.float32)
    left = np.flatnonzero(at < stop)
    at, stop = at[left], stop[left]
    while len(left):
        hit = keys[at] == grams[left]
        out[left[hit]] = values[at[hit]]
        more = ~hit & (at + 1 < stop)
        left, at, stop = left[more], at[more] + 1, stop[more]
    return out


def perplexities(docs: DataFrame, probabilities: DataFrame, keys: np.ndarray, id_col: str,
                 text_col: str) -> DataFrame:
    """(id, n_chars, perplexity) of every document; rows that repeat an id are scored together.

    A text without characters has no perplexity.  One shard of probabilities is
    held by the tasks at a time.
    """
    shards = -(-max(1, probabilities.count()) // SHARD_GRAMS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    parts = None
    for shard in range(shards):
        rows = probabilities.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).toArrow()
        table = _hash_table(*(rows.column(c).to_numpy() for c in ("gram", "logp")))
        shared = docs.sparkSession.sparkContext.broadcast((table, keys))
        part = stored(texts.mapInArrow(_summing(shared), f"id {kind}, n bigint, logp double"), "shard-sums")
        shared.unpersist()
        part = part if shard == 0 else part.withColumn("n", F.lit(0).cast("bigint"))
        parts = part if parts is None else parts.unionByName(part)
    sums = parts.groupBy("id").agg(F.sum("n").alias("n_chars"), F.sum("logp").alias("logp"))
    return sums.select("id", "n_chars",
                       F.when(F.col("n_chars") > 0, F.exp(-F.col("logp") / F.col("n_chars"))).alias("perplexity"))


def _summing(shared):
    """Adds up each text's log probabilities in one broadcast shard."""

    def run(batches):
        table, keys = shared.value
        for batch in batches:
            start = 0
            for part in _slices([t or "" for t in batch.column(1).to_pylist()]):
                grams, lengths = packed_grams(part, keys)
                sums = np.concatenate([[0.0], np.cumsum(_values(grams, table), dtype=np.float64)])
                ends = np.concatenate([[0], np.cumsum(lengths)])
                ids = batch.column(0).slice(start, len(part))
                start += len(part)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths), pa.array(np.diff(sums[ends]))], names=["id", "n", "logp"])

    return run


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is in the column of ``ids``, without moving texts where that can be helped.

    Whole-number ids are packed, 64 neighbours into one word, so that Spark can
    broadcast many times more of them; beyond its threshold it shuffles.
    """
    key = F.col(ids.columns[0])
    if docs.schema[id_col].dataType.typeName() not in ("byte", "short", "integer", "long"):
        return docs.join(ids.select(key.alias("_wanted")), docs[id_col] == F.col("_wanted"), "left_semi")
    bit = F.expr(f"shiftleft(1L, cast(`{ids.columns[0]}` & 63 AS int))")
    words = stored(ids.groupBy(F.shiftright(key.cast("bigint"), 6).alias("_block")).agg(F.bit_or(bit).alias("_word")),
                   "packed-ids")
    own = docs[id_col].cast("bigint")
    has = F.getbit(F.col("_word"), own.bitwiseAND(F.lit(63)).cast("int")) == 1
    return docs.join(words, (F.shiftright(own, 6) == F.col("_block")) & has, "left_semi")


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", quantile: float = 0.99) -> DataFrame:
    """One row per document: id, lang, n_chars, perplexity, threshold, kept.

    ``trusted_ids`` (one column) names the trusted documents.  Four fifths of
    them, by a hash, train the model; the others set the threshold of each
    language and length band (lengths within a factor of four), which the share
    ``quantile`` of them stays within.  Where so few are held out that the
    threshold would refuse more than that of all trusted texts, it is raised to
    theirs.  A band with fewer than ``BAND_TEXTS`` trusted texts takes the
    threshold of the next shorter band that has them, else that of its language,
    and a language without any that of all languages together.  Documents
    without text are not kept; without trusted documents all others are.
    """
    key = trusted_ids.columns[0]
    named = trusted_ids.select(F.col(key).alias("_trusted")).where("_trusted is not null").distinct()
    held = F.pmod(F.xxhash64("_trusted"), F.lit(5)) == 0
    training = with_ids(docs, named.where(~held), id_col).select(text_col)
    keys = alphabet(training)
    trusted = stored(gram_counts(training, keys), "grams")
    wanted = stored(gram_counts(docs.select(text_col), keys).select("gram"), "grams")
    rated = perplexities(docs, stored(gram_probabilities(trusted, wanted), "probabilities"), keys, id_col, text_col)
    languages = docs.groupBy(F.col(id_col).alias("_id")).agg(F.min(lang_col).alias("lang"))
    band = F.floor(F.log2("n_chars") / 2).alias("band")
    rated = stored(rated.join(languages, F.col("id").eqNullSafe(F.col("_id"))).select(*rated.columns, "lang", band),
                   "perplexities")
    judges = rated.join(named, F.col("id") == F.col("_trusted"))
    limit = F.greatest(F.percentile_approx(F.when(held, F.col("perplexity")), quantile, 10_000),
                       F.percentile_approx("perplexity", quantile, 10_000))
    overall = judges.agg(limit).first()[0]
    limits = judges.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("own"))
    bands = judges.groupBy(F.col("lang").alias("_band_lang"), F.col("band").alias("_band")).agg(
        limit.alias("near"), F.count("perplexity").alias("texts")).where(F.col("texts") >= BAND_TEXTS)
    longer = F.lead("_band", 1, 64).over(Window.partitionBy("_band_lang").orderBy("_band"))
    bands = bands.withColumn("_until", longer)
    threshold = F.coalesce("near", "own", F.lit(float("inf") if overall is None else overall))
    alike = F.col("lang").eqNullSafe(F.col("_band_lang")) & (
        F.col("band") >= F.col("_band")) & (F.col("band") < F.col("_until"))
    return rated.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(bands, alike, "left").select(
        F.col("id").alias(id_col), "lang", "n_chars", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )
