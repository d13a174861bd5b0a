"""Quality rules: repetition and length checks, then a likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials
over the buckets are compared: one of trusted texts, one of the whole corpus.
A text's score is its log likelihood ratio between them, divided by the number
of its features, and every text is judged by the same threshold.  The model has
one weight for each bucket, so its size is fixed and it enters the plan as a
constant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import SPACES, stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"


def _steps(last):
    """0 to ``last``, or nothing when that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def word_hashes(text):
    """64-bit hashes of a text's words, in order."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def feature_buckets(hashes, buckets: int):
    """Buckets of all words and pairs of neighbouring words."""
    pairs = F.transform(_steps(F.size(hashes) - 2),
                        lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1)))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def window_hashes(hashes):
    """Hashes of all windows of ``WINDOW`` words."""
    return F.transform(_steps(F.size(hashes) - WINDOW),
                       lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))


def repeated_words(windows):
    """Number of words that lie in windows found more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(ordered), F.lit(0),
        lambda _, s: F.aggregate(
            F.array(F.sort_array(F.transform(
                F.filter(s, lambda e, k: (e["h"] == F.get(s, k - 1)["h"]) | (e["h"] == F.get(s, k + 1)["h"])),
                lambda e: e["i"]))),
            F.lit(0),
            lambda _, at: F.aggregate(
                F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda a, b: a + b),
        ),
    )


def text_figures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, word hashes and the figures that the base rules use; a null text is empty."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    figures = texts.select(
        "id", word_hashes(F.col("text")).alias("hashes"), lines.alias("lines"),
        F.length(F.translate("text", BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
    )
    windows = figures.withColumn("windows", window_hashes(F.col("hashes")))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     repeated_words(F.col("windows"))).otherwise(0)
    return windows.select(
        "id", "hashes", F.size("hashes").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeats.cast("bigint").alias("n_repeat_words"),
    )


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """(bucket, n) over all features of all texts."""
    hashes = texts.select(word_hashes(F.coalesce(text_col, F.lit(""))).alias("h"))
    return (
        hashes.select(F.explode(feature_buckets(F.col("h"), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    )


def ratio_weights(trusted: DataFrame, corpus: DataFrame, text_col: str, buckets: int) -> list[float]:
    """Log ratio of trusted to corpus frequency for each bucket, smoothed by one count in each."""
    both = bucket_counts(corpus, text_col, buckets).withColumnRenamed("n", "all").join(
        bucket_counts(trusted, text_col, buckets).withColumnRenamed("n", "good"), "bucket", "full"
    )
    rows = both.select("bucket", F.coalesce("all", F.lit(0)), F.coalesce("good", F.lit(0))).collect()
    total, good = sum(r[1] for r in rows) + buckets, sum(r[2] for r in rows) + buckets
    ratios = {r[0]: math.log((r[2] + 1) / (r[1] + 1)) for r in rows}
    return [ratios.get(b, 0.0) + math.log(total / good) for b in range(buckets)]


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  buckets: int = 1 << 14, threshold: float | None = None, tolerated: float = 0.01) -> DataFrame:
    """One row per document: id, figures, base_failed, ratio, kept.

    ``trusted`` holds texts of known quality.  A text fails the base rules with
    fewer than 20 words or with more than 30 % of its words in repeated windows.
    Otherwise it is kept if its ratio reaches ``threshold``; without one, the
    threshold is the ratio that the share ``tolerated`` of the trusted texts
    stays below.  Half of the trusted texts, by a hash, shape the ratio and the
    other half sets the threshold, since a text always looks familiar to a model
    that has seen it.  Without trusted texts only the base rules decide.

    The result is stored in the shared folder: Spark would otherwise move a
    filter on it into the word functions, which then split a text for every word.
    """
    half = F.pmod(F.xxhash64(text_col), F.lit(2))
    weights = ratio_weights(trusted.where(half == 0), docs, text_col, buckets)
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")

    def rated(rows: DataFrame) -> DataFrame:
        features = rows.withColumn("features", feature_buckets(F.col("hashes"), buckets))
        total = F.aggregate("features", F.lit(0.0), lambda a, b: a + F.get(table, b))
        return features.withColumn("ratio", total / F.greatest(F.size("features"), F.lit(1)))

    if threshold is None:
        hashes = trusted.where(half == 1).select(word_hashes(F.coalesce(text_col, F.lit(""))).alias("hashes"))
        least = rated(hashes).agg(F.percentile_approx("ratio", tolerated, 10_000)).first()[0]
        threshold = float("-inf") if least is None else least
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = rated(text_figures(docs, id_col, text_col)).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("ratio") >= F.lit(threshold))).alias("kept"), "ratio",
    )
    return stored(judged, "quality")
