"""Connected components of a large graph by alternating star contractions.

Each round first links every node's larger neighbours to its smallest
neighbour, then every node's smaller neighbours to the smallest of them.  The
edge list shrinks to one star per component in a logarithmic number of rounds.
Minima are pre-aggregated before each shuffle, so a node with very many
neighbours costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    large = (
        both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where("a > b").distinct()
    )
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    joined = large.join(least, "a")
    return (
        joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select("a", F.col("m").alias("b")))
        .where("a > b").distinct()
    )


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one orderable type).

    The component is the smallest node reachable.  Loops and repeated links
    are allowed; nodes that only link to themselves are left out, as are links
    with a null end.
    """
    a, b = links.columns[:2]
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct(),
        "links",
    )
    mark = _mark(edges)
    while mark[0]:
        edges = stored(_stars(edges), "links")
        before, mark = mark, _mark(edges)
        if before == mark:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
