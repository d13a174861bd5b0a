"""Mix sources to target weights by Sainte-Lague apportionment of word blocks.

Each source's target is turned into blocks of equal numbers of words.  Sources
are cut into shards, and the blocks are given to shards by highest quotients
``votes / (2 k + 1)``, which yields an integer quota for each.  Within a shard
the documents stand in a seeded order that is read in a circle, and the quota is
taken as consecutive blocks from a seeded starting point.  Only per-shard sums
and per-document sizes are shuffled, never texts, and a large source is spread
over as many shards as its size asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import SPACES, stored, word_count


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words.  No target passes ``most`` times its
    source's size; what is cut off goes to the others by weight.  The shares
    are then ``min(cap, level * weight)`` with one common level, found from the
    sources in order of ``cap / weight``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("_ratio", "_rank")
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    capped = (
        sources.withColumn("_rank", F.row_number().over(order))
        .withColumn("_w", F.element_at(turn, F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_cap") / F.col("_w"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_w"
    ).over(rest)
    levels = capped.withColumn("_level", level).withColumn(
        "_common", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)
    )
    target = F.least("_cap", F.coalesce(F.col("_common") * F.col("_w"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, seats) -> DataFrame:
    """Add ``quota``: ``seats`` given to rows by their ``votes`` and highest quotients.

    A divisor that certainly gives too few seats settles all but about one
    seat for each row; only those last quotients are listed and ranked.  Ties go
    to the row with the smaller ``party``.
    """
    everything = Window.partitionBy()
    rows = (
        parties.withColumn("_seats", seats)
        .withColumn("_n", F.count(F.lit(1)).over(everything))
        .withColumn("_votes", F.sum("votes").over(everything))
    )
    share = F.when(F.col("_votes") > 0, F.col("votes") / F.col("_votes")).otherwise(0.0)
    rows = rows.withColumn(
        "_least", F.greatest(F.floor(share * (F.col("_seats") - F.col("_n") / 2) + 0.5), F.lit(0))
    ).withColumn("_most", F.floor(share * (F.col("_seats") + F.col("_n") / 2) + 0.5))
    rows = rows.withColumn("_open", F.col("_seats") - F.sum("_least").over(everything))
    rank = Window.orderBy(F.desc("_quotient"), "party")
    extra = (
        rows.where("_most > _least and votes > 0")
        .select("party", "votes", "_open", F.explode(F.sequence("_least", F.col("_most") - 1)).alias("_k"))
        .withColumn("_quotient", F.col("votes") / (2 * F.col("_k") + 1))
        .withColumn("_place", F.row_number().over(rank))
        .where("_place <= _open").groupBy("party").agg(F.count(F.lit(1)).alias("_extra"))
    )
    quota = F.col("_least") + F.coalesce("_extra", F.lit(0))
    return rows.join(extra, "party", "left").select(*parties.columns, quota.alias("quota"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    shard_rows: int = 100_000,
    seed: int = 42,
    keep_source: bool = False,
) -> DataFrame:
    """One row per input row: id, size, source_size, target, taken, and the source if it is to be kept.

    ``taken`` is the number of the document's words in the mix, repeats
    counted, at most ``most`` times its size; ``most`` is a whole number.  The
    words taken from a source differ from its target by less than one block
    for each of its shards.  Sources may be null or empty, which are different
    sources; a null text has no words.  Results depend on the rows and the
    seed only.
    """
    split = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
        F.split(F.coalesce(text_col, F.lit("")), SPACES).alias("_parts"),
    )
    rows = stored(
        split.select("_id", "source", word_count(F.col("_parts")).cast("bigint").alias("size"),
                     F.xxhash64(F.lit(seed), "_id").alias("_order")),
        "sizes",
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                      F.count(F.lit(1)).alias("_rows"))
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words),
                        F.ceil(F.col("_rows") / shard_rows))
    targets = stored(
        source_targets(sums.select("source", "source_size"), weights, share, most)
        .join(sums.select(F.col("source").alias("_s"), shards.alias("_shards")),
              F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_source"), "source_size", "target", "_shards"),
        "targets",
    )
    dealt = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod(F.xxhash64("_order"), F.col("_shards"))
    )
    cells = dealt.groupBy("_source", "_shard").agg(
        F.sum("size").alias("_words"), F.first("source_size").alias("_of"),
        F.first("target").alias("_target"),
    )
    votes = F.when(F.col("_of") > 0, F.col("_target") * F.col("_words") / F.col("_of")).otherwise(0.0)
    party = F.struct(F.col("_source").isNull().alias("none"), F.col("_source").alias("source"),
                     F.col("_shard").alias("shard"))
    blocks = F.floor(F.sum("votes").over(Window.partitionBy()) / block_words + 0.5)
    quotas = stored(
        apportion(cells.select(party.alias("party"), votes.alias("votes"), "_words"), blocks)
        .select(F.col("party.source").alias("_s"), F.col("party.shard").alias("_k"), "_words",
                F.least(F.col("quota") * block_words, F.col("_words") * int(most)).alias("_quota")),
        "quotas",
    )
    placed = dealt.withColumn(
        "_end", F.sum("size").over(
            Window.partitionBy("_source", "_shard").orderBy("_order", "_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).join(quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))
    # The quota covers the circle some whole times, and then from a seeded block onwards.
    n_blocks = F.greatest(F.ceil(F.col("_words") / block_words), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), n_blocks) * block_words
    low, high = F.col("_end") - F.col("size"), F.col("_end")

    def overlap(start, stop):
        return F.greatest(F.least(high, stop) - F.greatest(low, start), F.lit(0))

    part = F.col("_quota") - F.col("_rounds") * F.col("_words")
    taken = F.col("_rounds") * F.col("size") + overlap(F.col("_first"), F.col("_first") + part) + overlap(
        F.lit(0), F.col("_first") + part - F.col("_words")
    )
    return (
        placed.withColumn("_first", first)
        .withColumn("_rounds", F.when(F.col("_words") > 0, F.floor(F.col("_quota") / F.col("_words")))
                    .otherwise(0))
        .select(F.col("_id").alias(id_col), "size", "source_size", "target",
                taken.cast("bigint").alias("taken"), *(["source"] if keep_source else []))
    )


def take_mixture(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as mixed: each document as often as the mix takes its words.

    A document is taken whole.  Where the mix takes a part of it, which happens
    at the two ends of each shard's selection, the parts add up along the source's
    order, and the document at which they start a new whole is taken.  So each source
    stays near its target, and none that the mix takes words from is lost, even
    one of a single long document.  Documents without words are not part of a mix
    measured in words and stay once.  Rows that share an id are taken equally often.
    """
    mixed = stored(mix_sources(docs, id_col, **options, keep_source=True), "mixture")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size"))).cast("int")
    part = F.when(F.col("size") > 0, (F.col("taken") % F.col("size")) / F.col("size")).otherwise(0.0)
    # Only the few documents taken in part meet in a window.
    counted = mixed.select(F.col(id_col).alias("_key"), "source", copies.alias("_copies"), part.alias("_part"))
    order = Window.partitionBy("source").orderBy(F.xxhash64("_key"), "_key", "_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("_part").over(order)
    parts = counted.where("_part > 0").withColumn("_upto", upto).withColumn(
        "_copies", (F.col("_copies") + F.ceil(F.col("_upto") - 1e-9) - F.ceil(F.col("_upto") - F.col("_part") - 1e-9)).cast("int"))
    counts = counted.where("_part = 0").select("_key", "_copies").unionByName(parts.select("_key", "_copies")).groupBy(
        "_key").agg(F.max("_copies").alias("_copies")).where("_copies > 0")
    joined = docs.join(counts, docs[id_col].eqNullSafe(counts["_key"]))
    repeat = F.explode(F.sequence(F.lit(1), counts["_copies"])).alias("_mixture_copy")
    return joined.select(*[docs[c] for c in docs.columns], repeat).drop("_mixture_copy")
