"""Subtree sums of a large forest by parallel tree contraction.

Each round first rakes all leaves into their parents and then compresses unary
chains: a node with a single child is spliced out where a seeded coin picks it and
not its child, and the child takes over its place.  A forest of any shape, a bare
chain included, shrinks to nothing in a number of rounds that is logarithmic in
its size.  What was spliced out is then re-expanded in reverse order, which gives
every node its own total.  A node with very many children costs no more than its
edges: their sums are partly aggregated before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import stored


def _coin(node: str, turn: int):
    return F.pmod(F.xxhash64(F.lit(turn), F.col(node)), F.lit(2)) == 1


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """(node, values) with each of ``values`` summed over the node and all below it.

    ``tree`` has the columns ``node`` (unique, not null), ``parent`` (null for
    roots) and ``values`` (whole numbers).  A parent that is not a node must not
    occur.  An empty forest gives an empty result.
    """
    # "above" collects what was spliced out between a node and its present parent.
    rest = stored(tree.select("node", "parent", *[F.col(v).cast("bigint").alias(v) for v in values],
                              *[F.lit(0).cast("bigint").alias(f"above_{v}") for v in values]), "forest")
    raked, spliced, turn = [], [], 0
    while not rest.isEmpty():
        turn += 1
        children = rest.where("parent is not null").groupBy(F.col("parent").alias("_of")).agg(
            F.count(F.lit(1)).alias("kids"))
        state = stored(rest.join(children, F.col("node") == F.col("_of"), "left").drop("_of"), "forest-state")
        leaves = state.where("kids is null")
        raked.append(leaves.select("node", *values))
        gained = leaves.groupBy(F.col("parent").alias("_of")).agg(
            F.count(F.lit(1)).alias("_gone"), *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"_{v}") for v in values])
        inner = stored(
            state.where("kids is not null").join(gained, F.col("node") == F.col("_of"), "left").select(
                "node", "parent",
                ((F.col("kids") - F.coalesce("_gone", F.lit(0)) == 1) & F.col("parent").isNotNull()).alias("unary"),
                *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values],
                *[f"above_{v}" for v in values]),
            "forest-inner")
        rest, log = _compress(inner, values, turn)
        if log is not None:
            spliced.append(log)
    if not raked:
        return tree.select("node", *[F.col(v).cast("bigint").alias(v) for v in values])
    totals = reduce(DataFrame.unionByName, raked)
    for log in reversed(spliced):
        below = totals.select(F.col("node").alias("child"), *[F.col(v).alias(f"_{v}") for v in values])
        totals = totals.unionByName(stored(
            log.join(below, "child").select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]),
            "forest-totals"))
    return totals


def _compress(inner: DataFrame, values: Sequence[str], turn: int) -> tuple[DataFrame, DataFrame | None]:
    """Splice unary nodes out; what is left, and (node, child, values) for each spliced node."""
    plain = ["node", "parent", *values, *[f"above_{v}" for v in values]]
    picked = inner.where(F.col("unary") & _coin("node", turn))
    if picked.isEmpty():
        return inner.select(*plain), None
    over = picked.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"),
                         *[F.col(c).alias(f"_{c}") for c in plain[2:]])
    stays = ~(F.col("unary") & _coin("node", turn))
    joined = stored(inner.join(over, (F.col("parent") == F.col("_node")) & stays, "left"), "forest-joined")
    out = F.col("_node").isNotNull()
    log = stored(joined.where(out).select(
        F.col("_node").alias("node"), F.col("node").alias("child"),
        *[(F.col(f"_{v}") + F.col(f"above_{v}")).alias(v) for v in values]), "forest-spliced")
    moved = joined.join(log.select(F.col("node").alias("_out")), F.col("node") == F.col("_out"), "left_anti").select(
        "node", F.when(out, F.col("_parent")).otherwise(F.col("parent")).alias("parent"), *values,
        *[(F.col(f"above_{v}") + F.when(out, F.col(f"_{v}") + F.col(f"_above_{v}")).otherwise(0)).alias(f"above_{v}")
          for v in values])
    return stored(moved, "forest"), log
