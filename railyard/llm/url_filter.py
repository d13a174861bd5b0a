"""URL verdicts from host rules and, where none fits, a learned model.

The model is logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import UPPER


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and a path's beginning."""

    host: str
    path: str
    verdict: str


def url_host(url):
    """Host of a url, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       UPPER, UPPER.lower())


def url_path(url):
    """Path of a url with its leading slash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host, path, rules: Sequence[Rule]):
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text, kind: str, sizes: Sequence[int]):
    """Character n-grams of a text, marked with the part of the url they come from."""
    plain = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]", "0"), F.lit("$"))
    found = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain) - n + 1, F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(kind), F.substring(plain, i, F.lit(n))))
        for n in sizes
    ]
    return F.concat(*found)


class UrlModel:
    """Probability that a url is to be blocked, learned from labelled urls."""

    def __init__(self, labelled: DataFrame, max_rows: int = 5000, buckets: int = 1 << 14,
                 sizes: Sequence[int] = (2, 3, 4), seed: int = 42):
        """Fit on rows (url, blocked 0/1); at most ``max_rows``, chosen by a hash of the url.

        Null urls and labels are ignored.  Without rows of both labels the
        probability is the share of blocked rows, or 0 without any row.
        """
        self.sizes = sizes
        self.hashing = HashingTF(numFeatures=buckets, inputCol="grams", outputCol="features")
        rows = (
            labelled.where("url is not null and blocked is not null")
            .select("url", F.col("blocked").cast("double").alias("label")).distinct()
            .orderBy(F.xxhash64(F.lit(seed), "url"), "label").limit(max_rows)
        )
        rows = self._features(rows).select("features", "label").cache()
        self.share = rows.agg(F.avg("label")).first()[0] or 0.0
        self.model = None
        if 0 < self.share < 1:
            self.model = LogisticRegression(maxIter=50, regParam=0.001).fit(rows)
        rows.unpersist()

    def _features(self, df: DataFrame) -> DataFrame:
        grams = F.concat(_grams(url_host(F.col("url")), "h", self.sizes),
                         _grams(url_path(F.col("url")), "p", self.sizes))
        return self.hashing.transform(df.withColumn("grams", grams))

    def score(self, df: DataFrame, url_col: str = "url", out: str = "block_score") -> DataFrame:
        """Add the probability to be blocked; a null url is judged like an empty one."""
        if self.model is None:
            return df.withColumn(out, F.lit(float(self.share)))
        packed = df.select(F.struct(*df.columns).alias("row"),
                           F.coalesce(url_col, F.lit("")).alias("url"))
        scored = self.model.transform(self._features(packed).select("row", "features"))
        return scored.select("row.*", vector_to_array("probability")[1].alias(out))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, id_col: str = "page_id",
               url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """One row per input row: id, host, path, rule, verdict (allow or block), block_score.

    The longest rule that fits decides; ``rule`` is null where none does, and
    then the model decides.  A null url has an empty host and path.
    """
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    named = named.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    scored = model.score(named.withColumn("found", matched_rule(F.col("host"), F.col("path"), rules)))
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "block_score",
    )
