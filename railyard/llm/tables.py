"""Shared-folder tables that cut lineage, and row selection by id.

Intermediate results that several later steps read are written once as
Parquet into the folder named by ``spark.checkpoint.dir``, which all executors
share, so a lost executor never loses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import checkpoint_root

# White space and words as every text operator here defines them (ASCII only).
SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text):
    """Lower-case A-Z only; null becomes the empty string."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def keep_rows(docs: DataFrame, kept: DataFrame, mark: Column, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (an id and a mark), one row for each pair.

    ``mark`` tells texts apart that share an id, or have none.  Pairs are normally
    unique; rows that repeat one are reduced to one, and only those rows are
    shuffled for it.
    """
    marked = docs.select("*", mark.alias("_mark"))
    pairs = marked.groupBy(F.col(id_col).alias("_id"), F.col("_mark").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    wanted = kept.select(F.col(kept.columns[0]).alias("_kept"), F.col(kept.columns[1]).alias("_text")).distinct()
    found = stored(pairs.join(wanted, F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_of") == F.col("_text")))
                   .select("_id", "_of", "_rows"), "kept-rows")

    def rows(chosen: DataFrame) -> DataFrame:
        return marked.join(chosen, marked[id_col].eqNullSafe(chosen["_id"]) & (marked["_mark"] == chosen["_of"]),
                           "left_semi")

    result = rows(found.where("_rows = 1"))
    if not found.where("_rows > 1").isEmpty():
        result = result.unionByName(rows(found.where("_rows > 1")).dropDuplicates([id_col, "_mark"]))
    return result.drop("_mark")


def word_count(parts):
    """Number of words in a text that was split at what separates them."""
    edges = (F.element_at(parts, 1) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - edges, F.lit(0))
