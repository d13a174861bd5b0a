"""Toxicity scores: boosted trees over dense text features, calibrated.

The features are densities of a lexicon, its closeness to second-person words,
capitals, punctuation and obfuscated spellings.  The lexicon holds common
insults and, for languages and slang they miss, terms learned from labelled
texts: words and word beginnings that occur in several different toxic texts and
hardly anywhere else.  A gradient-boosted tree model turns the features into a
score, which isotonic regression maps to a probability on rows the trees have
not seen.

Only a bounded sample of labelled rows is used for fitting; every text is
scored, whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import stored

# Common insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers pathetic worthless trash scum disgusting "
    "clown garbage imbecile fool jerk bastard bitch asshole shit fuck fucking crap vermin retard "
    "idiotin dumm dummkopf trottel arschloch scheisse abschaum versager widerlich "
    "idiote imbécile crétin connard salope merde ordure minable débile "
    "idiota imbécil estúpido estúpida tonto basura asqueroso mierda cabrón patético".split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre "
    "vos tú ti tus usted ustedes vosotros vuestro".split()
)
# Signs and digits that stand for letters in obfuscated spellings.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
OBFUSCATED = re.compile(r"[^\W\d_][*@$!013457#]+[^\W\d_]|(?:\b[^\W\d_][.\-_ ]){3,}")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
EDGES = ".,;:!?\"'()[]{}|*#$%&<>-_~`"
PREFIXES = (4, 5, 6)
NEAR_WORDS = 5
FEATURES = 13


def terms(words: list[str]) -> set[str]:
    """Words and word beginnings (with a trailing ``*``) that may enter the lexicon."""
    found = set(words)
    for n in PREFIXES:
        found.update(w[:n] + "*" for w in words if len(w) > n)
    return found


def words_of(text: str) -> list[str]:
    return [w for x in text.lower().split() if (w := x.strip(EDGES))]


def describe(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one text; an empty text has all zeros."""
    words = words_of(text)
    n, chars = len(words), len(text)
    if not n:
        return [0.0] * FEATURES
    weight: dict[str, float] = {}
    plain = 0
    for word in set(words):
        if word in INSULTS or word.translate(DISGUISES) in INSULTS:
            plain += 1
            weight[word] = 4.0
            continue
        best = max(lexicon.get(word, 0.0), *(lexicon.get(word[:k] + "*", 0.0) for k in PREFIXES))
        if best:
            weight[word] = best
    hits = [i for i, w in enumerate(words) if w in weight] if weight else []
    near = sum(
        1 for i in hits
        if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1])
    )
    letters = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        len(hits) / n, math.log1p(len(hits)), float(len(weight)), plain / n, max(weight.values(), default=0.0),
        sum(weight.values()) / n, near / n, letters / chars,
        text.count("!") / chars, text.count("?") / chars,
        sum(map(text.count, "#$%&*@|")) / chars, len(OBFUSCATED.findall(text)) / n,
        len(STRETCHED.findall(text)) / n,
    ]


def learn_lexicon(sample: DataFrame, most: int = 5000, least_texts: int = 5,
                  evidence: float = 12.0) -> dict[str, float]:
    """Terms typical of toxic rows in ``sample`` (text, label), with their log odds.

    Texts that share their smallest five-word shingle hash count once, so a much
    copied text cannot lift its own words into the lexicon.  A term needs
    ``least_texts`` different toxic texts and a log likelihood ratio of
    ``evidence`` over the base rate.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(text) for text in batch["text"]]
            yield pd.DataFrame({
                "terms": [list(terms(w)) for w in words],
                "origin": [
                    min(xxhash.xxh64_intdigest(" ".join(w[i : i + 5])) for i in range(max(1, len(w) - 4)))
                    >> 1 for w in words
                ],
                "label": batch["label"],
            })

    listed = sample.select("text", "label").mapInPandas(
        run, "terms array<string>, origin bigint, label int"
    )
    counts = (
        listed.select(F.explode("terms").alias("term"), "origin", "label").distinct()
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    )
    rate = sample.agg(F.avg("label")).first()[0]
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all") - F.col("toxic") + 0.5)) - F.lit(
        math.log(rate / (1 - rate))
    )
    rows = (
        counts.where(F.col("toxic") >= least_texts).withColumn("odds", odds)
        .where(F.col("odds") * F.col("toxic") >= evidence).where("odds > 2")
        .orderBy(F.desc(F.col("odds") * F.col("toxic")), "term").limit(most).collect()
    )
    return {r.term: r.odds for r in rows}


class ToxicityModel:
    """Scores texts with fitted trees, or with one share where nothing could be fitted."""

    def __init__(self, lexicon: dict[str, float], trees=None, curve=None, share: float = 0.0):
        self.lexicon, self.trees, self.curve, self.share = lexicon, trees, curve, share

    def features(self, text: str):
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def dense(texts: pd.Series) -> pd.Series:
            return pd.Series([describe(t or "", lexicon) for t in texts])

        return array_to_vector(dense(text))

    def margins(self, rows: DataFrame) -> DataFrame:
        """``rows`` with column ``features`` and the trees' ``margin``."""
        return self.trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, df: DataFrame, text_col: str = "text", out: str = "score") -> DataFrame:
        """Add the probability that each text is toxic."""
        if self.trees is None:
            return df.withColumn(out, F.lit(float(self.share)))
        # The models add columns of their own, so the rows travel in a struct.
        packed = df.select(F.struct(*df.columns).alias("row"), self.features(text_col).alias("features"))
        scored = self.curve.transform(self.margins(packed).select("row", "margin"))
        return scored.select("row.*", F.col("prediction").alias(out))


def fit_toxicity(labelled: DataFrame, max_rows: int = 10_000, trees: int = 20, depth: int = 4,
                 seed: int = 42) -> ToxicityModel:
    """Fit on rows (id, text, label 0/1).

    At most ``max_rows`` rows are used, chosen by a hash of their id; a fifth of
    them calibrates.  Rows with a null label are ignored, a null text is empty.
    Without rows of both labels every text scores the share of toxic rows, or 0
    without any row.
    """
    chosen = labelled.where("label is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"),
        F.xxhash64(F.lit(seed), "id").alias("order"),
    )
    sample = stored(chosen.orderBy("order").limit(max_rows).repartition(12, "order"), "labelled")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return ToxicityModel({}, share=share)
    # What calibrates must be as new to the lexicon as it is to the trees.
    grown = sample.where(F.pmod("order", F.lit(5)) > 0)
    model = ToxicityModel(learn_lexicon(grown if grown.select("label").distinct().count() == 2 else sample))
    rows = sample.select(model.features("text").alias("features"), "label",
                         F.pmod("order", F.lit(5)).alias("part"))
    rows = stored(rows, "features")

    def both_labels(part: DataFrame) -> DataFrame:
        return part if part.select("label").distinct().count() == 2 else rows

    grower = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)
    model.trees = grower.fit(both_labels(rows.where("part > 0")))
    held_back = model.margins(both_labels(rows.where("part = 0"))).select(
        "margin", F.col("label").cast("double").alias("label")
    )
    model.curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(held_back)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                   text_col: str = "text", max_rows: int = 10_000, seed: int = 42) -> DataFrame:
    """(id, text, label) of a bounded sample of the labelled documents.

    Labels are chosen by a hash of their id before any text is read, twice as
    many as needed in case some have no document.
    """
    few = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "id")).limit(2 * max_rows)
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(few), "id"
    )
