"""Corpus jobs: each applies one operator to a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import (
    byte_bpe,
    digest_tree,
    html_text,
    kneser_ney,
    licenses,
    mixture,
    quality_ratio,
    simhash,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from railyard.llm.tables import shared_path, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixture.mix_sources(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_distance=4)


def _fold():
    """0 to 3 by the document's id; fold 2 is held out of fitting."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus, fitted outside the held-out fold."""
    rows = toxicity.labelled_texts(docs, labels.where(_fold() != 2), "toxic")
    return toxicity.fit_toxicity(rows)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the held-out fold marked."""
    docs = _table(spark, folder, "documents")
    model = fitted_toxicity(docs, _table(spark, folder, "labels"))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", (_fold() == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts and the document that stays, for every document."""
    return digest_tree.exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(_table(spark, folder, "documents"), ranks)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC archives in the shared folder, then list what they hold."""
    path = shared_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    listed = warc.resolve_revisits(warc.read_archives(spark, path))
    return listed.select(F.col("document_id").cast("bigint").alias("page_id"), "payload_bytes",
                         "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document.

    Trusted texts are all those labelled good, once for each such label; the corpus
    they are compared with is every document.
    """
    docs, good = _table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1")
    trusted = kneser_ney.with_ids(docs, good.select("doc_id"), "doc_id").select("doc_id", "text")
    again = stored(good.groupBy("doc_id").agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0"), "labelled-again")
    if not again.isEmpty():
        copies = trusted.join(again, "doc_id").withColumn("copy", F.explode(F.expr("sequence(1, more)")))
        trusted = trusted.unionByName(copies.select("doc_id", "text"))
    return quality_ratio.judge_quality(docs, trusted)


URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str, max_labelled: int = 5000) -> DataFrame:
    """Allow or block every page's url.

    The rules are the reviewed decisions; a bounded sample of the urls they
    decide is the labelled table that the model for all other urls learns from.
    """
    pages = _table(spark, folder, "pages")
    url = F.col("url")
    found = url_filter.matched_rule(url_filter.url_host(url), url_filter.url_path(url), URL_RULES)
    labelled = pages.select("url", (found["verdict"] == "block").cast("int").alias("blocked"))
    model = url_filter.UrlModel(labelled, max_rows=max_labelled)
    return url_filter.judge_urls(pages, URL_RULES, model)


LICENSE_PHRASES = (
    licenses.phrase_signature("under the mit license", "mit"),
    licenses.phrase_signature("apache license version 2", "apache-2"),
    licenses.phrase_signature("cc by nc", "cc-by-nc"),
)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return licenses.license_summary(_table(spark, folder, "documents"), LICENSE_PHRASES)


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of all texts labelled good, and its verdict."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return kneser_ney.classify_quality(_table(spark, folder, "documents"), good)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with weights learned from pages that mark their content."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.learn_weights(pages))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every usable embedding on its 16 strongest components.

    A deviation too large for a long is null.
    """
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=16, scale=64.0, offset=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
