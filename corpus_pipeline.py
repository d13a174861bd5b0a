"""Prepare a text corpus for training: filter, deduplicate, mix, tokenize.

``STAGES`` are applied in order to the ``documents`` table of a folder.  Every
stage takes ``(spark, docs, folder)`` and works on all that the one before it
kept; its result is written to the shared checkpoint folder and read again, so
a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import byte_bpe, digest_tree, jobs, mixture, simhash
from railyard.llm.tables import stored

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is below ``TOXIC_FROM``."""
    model = jobs.fitted_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(docs, out="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return digest_tree.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source by its weight; a document may be taken twice."""
    return mixture.take_mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the digest of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), ranks).drop("text")
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
