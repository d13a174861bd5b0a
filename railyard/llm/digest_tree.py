"""Exact duplicates by a tree of merges over sorted digest runs.

Every input partition yields a run: its rows' text digests with the identifier
that stays and the number of rows.  Runs are merged in rounds, ``fan_in`` at a
time, until one is left.  Struct maxima make Spark merge by sorting on the
digest, so each round is a multiway merge of sorted runs that keeps the winning
identifier.  However often a text occurs, one task receives at most one row per
merged run for it.

A digest is verified at every level by the text's byte length and a second,
independent hash, which are part of the merge key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import ascii_lower, keep_rows, stored

KEY = ("_digest", "_bytes", "_check")


def merge_runs(digests: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge rows (run, key columns, best, rows) until one run is left."""
    merged = digests
    while True:
        merged = merged.groupBy("_run", *KEY).agg(
            F.max("_best").alias("_best"), F.sum("_rows").alias("_rows")
        )
        if runs <= 1:
            return merged.drop("_run")
        merged = merged.withColumn("_run", F.expr(f"_run div {fan_in}"))
        runs = -(-runs // fan_in)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  ``keep`` names which identifier of equal texts stays, the
    ``largest`` or the ``smallest``.  Exactly one row per group is kept, also
    when rows repeat an identifier.  A null identifier stays only where its
    group has no other.  An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    text = docs.select(F.col(id_col).alias("_id"), ascii_lower(F.col(text_col)).alias("_text"))
    rows = stored(
        text.select(
            "_id",
            F.monotonically_increasing_id().alias("_row"),
            F.unhex(F.sha2("_text", 256)).alias("_digest"),
            F.octet_length("_text").alias("_bytes"),
            F.xxhash64("_text").alias("_check"),
            F.pmod(F.spark_partition_id(), F.lit(runs)).cast("bigint").alias("_run"),
        ),
        "digests",
    )
    rank = F.col("_id") if keep == "largest" else -F.col("_id")
    best = F.struct(rank.alias("rank"), F.col("_row").alias("row"))
    winners = merge_runs(
        rows.select("_run", *KEY, best.alias("_best"), F.lit(1).cast("bigint").alias("_rows")),
        runs, fan_in,
    )
    winner = F.col("_best.rank") if keep == "largest" else -F.col("_best.rank")
    return rows.join(winners, list(KEY)).select(
        F.col("_id").alias(id_col),
        winner.cast(docs.schema[id_col].dataType).alias("keep_id"),
        F.col("_rows").alias("group_size"),
        (F.col("_row") == F.col("_best.row")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, whatever their ids are."""
    found = exact_duplicates(docs, id_col, text_col, keep).where("kept")
    return keep_rows(docs, found.select(id_col, "text_sha256"), F.sha2(ascii_lower(F.col(text_col)), 256), id_col)
