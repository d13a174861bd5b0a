"""The rail network as a graph of stations, and iterative graph jobs on it.

Nodes are stations (a stop's parent station, or the stop itself); edges come
from consecutive calls of a trip and from transfer rules.  The station graph
is bounded by the stops table, but the algorithms never gather it on the
Spark driver: each is a loop of DataFrame joins and aggregations whose state
(one row per station) is checkpointed into ``spark.checkpoint.dir`` every
round, so lineage stays short and a lost executor recomputes one round only.

* ``station_components``: minimum-label propagation with pointer jumping,
  which halves label chains each round.
* ``min_hops``: breadth-first frontier expansion with an anti-join on the
  visited set.
* ``earliest_arrival``: round-based relaxation over trips (each round allows
  one more boarding), exact for free transfers within a station.
* ``pagerank``: power iteration with dangling-mass redistribution.

Every loop runs until nothing changes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.cleaning import to_int
from railyard.operators.schedule import ordered_calls, station_of
from railyard.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def run_edges(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """(src, dst, runs): station of a call to station of the next call, self-loops dropped."""
    stations = station_of(stops)
    calls = ordered_calls(stop_times).where(F.col("next_stop_id").isNotNull())
    pairs = calls.groupBy("stop_id", "next_stop_id").agg(F.count(F.lit(1)).alias("_n"))
    src = stations.select(F.col("stop_id"), F.col("station_id").alias("src"))
    dst = stations.select(F.col("stop_id").alias("next_stop_id"), F.col("station_id").alias("dst"))
    return (
        pairs.join(src, "stop_id")
        .join(dst, "next_stop_id")
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("_n").cast("bigint").alias("runs"))
    )


def hub_station(stops: DataFrame, name: str) -> DataFrame:
    """The station (location_type 1) whose cleaned name is exactly ``name``."""
    return stops.where((F.col("stop_name") == name) & (to_int("location_type") == 1)).select(
        F.col("stop_id").alias("station_id")
    )


# ------------------------------------------------------------- components

def station_components(
    stop_times: DataFrame, stops: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Connected groups of stations linked by scheduled runs or transfer rules."""
    checkpoint_root(stop_times.sparkSession)
    stations = station_of(stops)
    runs = run_edges(stop_times, stops).select("src", "dst")
    tr = (
        transfers.join(stations.withColumnRenamed("stop_id", "from_stop_id")
                       .withColumnRenamed("station_id", "src"), "from_stop_id")
        .join(stations.withColumnRenamed("stop_id", "to_stop_id")
              .withColumnRenamed("station_id", "dst"), "to_stop_id")
        .select("src", "dst")
    )
    directed = runs.unionByName(tr).where(F.col("src") != F.col("dst"))
    edges = _cut(
        directed.unionByName(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    called = stop_times.select("stop_id").distinct().join(stations, "stop_id").select("station_id")
    transferred = (
        transfers.select(F.col("from_stop_id").alias("stop_id"))
        .unionByName(transfers.select(F.col("to_stop_id").alias("stop_id")))
        .join(stations, "stop_id")
        .select("station_id")
    )
    nodes = called.unionByName(transferred).distinct()
    labels = _cut(nodes.select(F.col("station_id").alias("v"), F.col("station_id").alias("label")))
    while True:
        offered = edges.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), "label"
        )
        propagated = _cut(
            labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        )
        up = propagated.select(F.col("v").alias("label"), F.col("label").alias("_up"))
        jumped = propagated.join(up, "label", "left").select(
            "v", F.least("label", F.coalesce("_up", "label")).alias("label"))
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "v").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("station_id"), F.col("label").alias("component_id"), "component_size"
    )


# ------------------------------------------------------------------ hops

def min_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from ``source`` (one ``station_id`` row) to each reachable station."""
    checkpoint_root(edges.sparkSession)
    links = _cut(edges.select("src", "dst").distinct())
    visited = _cut(source.select(F.col("station_id"), F.lit(0).alias("hops")))
    frontier = visited
    for depth in count(1):
        reached = (
            frontier.select(F.col("station_id").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("station_id"))
            .distinct()
            .join(visited, "station_id", "left_anti")
        )
        frontier = _cut(reached.withColumn("hops", F.lit(depth)))
        if frontier.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(frontier))
    return visited.select("station_id", F.col("hops").cast("int"))


# ------------------------------------------------------- earliest arrival

def connections(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Timed runs between adjacent calls of running trips, grouped into unbroken chains.

    ``calls`` is ``schedule.ordered_calls`` restricted to the trips running
    on the day.  A run exists when the call's departure and the next call's
    arrival are readable; a missing run breaks the trip into separate chains
    because a journey cannot ride through it.  A stop missing from ``stops``
    stands for itself as a station.
    """
    stations = station_of(stops)
    ok = (
        F.col("dep_s").isNotNull() & F.col("next_arr_s").isNotNull()
        & F.col("stop_id").isNotNull() & F.col("next_stop_id").isNotNull()
    )
    w = Window.partitionBy("trip_id").orderBy("seq")
    chained = calls.withColumn(
        "chain", F.sum(F.when(ok, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(ok)
    src = stations.select("stop_id", F.col("station_id").alias("from_station"))
    dst = stations.select(F.col("stop_id").alias("next_stop_id"), F.col("station_id").alias("to_station"))
    return chained.join(src, "stop_id", "left").join(dst, "next_stop_id", "left").select(
        "trip_id", "chain", "seq",
        F.coalesce("from_station", "stop_id").alias("from_station"), "dep_s",
        F.coalesce("to_station", "next_stop_id").alias("to_station"),
        F.col("next_arr_s").alias("arr_s"),
    )


def earliest_arrival(conns: DataFrame, source: DataFrame, start_s: int) -> DataFrame:
    """Earliest arrival (seconds after midnight) at each station reachable from ``source``.

    Round k allows k boardings: a trip chain can be boarded at any run whose
    departure is no earlier than the best arrival at its station, and every
    later run of that chain is reached without further checks.
    """
    checkpoint_root(conns.sparkSession)
    links = _cut(conns)
    best = _cut(source.select("station_id", F.lit(start_s).cast("int").alias("arrival_s")))
    while True:
        boards = (
            links.join(best.withColumnRenamed("station_id", "from_station"), "from_station")
            .where(F.col("dep_s") >= F.col("arrival_s"))
            .groupBy("trip_id", "chain")
            .agg(F.min("seq").alias("_board"))
        )
        reached = (
            links.join(boards, ["trip_id", "chain"])
            .where(F.col("seq") >= F.col("_board"))
            .groupBy(F.col("to_station").alias("station_id"))
            .agg(F.min("arr_s").alias("arrival_s"))
        )
        merged = _cut(
            best.unionByName(reached.select("station_id", F.col("arrival_s").cast("int")))
            .groupBy("station_id")
            .agg(F.min("arrival_s").alias("arrival_s"))
        )
        improved = merged.join(best.withColumnRenamed("arrival_s", "_old"), "station_id", "left").where(
            F.col("_old").isNull() | (F.col("arrival_s") < F.col("_old"))
        ).limit(1).count()
        best = merged
        if improved == 0:
            break
    return best


# ------------------------------------------------------------- pagerank

def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_steps: int = 2000,
    check_every: int = 8,
) -> DataFrame:
    """Weighted PageRank over (src, dst, runs) with dangling mass spread evenly.

    With dangling mass spread like the teleport term, the PageRank vector is
    proportional to the fixed point of ``x = (1 - d) / N + d P' x`` (dangling
    rows of ``P`` zero), normalised to sum 1 at the end.  Power steps go on until
    ``check_every`` of them change the scores by less than ``tol`` in total; the
    change shrinks at least by the damping factor in each step.  Scores that
    have not settled after ``max_steps`` steps are an error.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "dst", F.col("runs").cast("double").alias("w"))
    out_w = links.groupBy("src").agg(F.sum("w").alias("_out"))
    step = _cut(links.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("_out")).alias("p")))
    nodes = _cut(
        step.select(F.col("src").alias("v")).unionByName(step.select(F.col("dst").alias("v")))
        .distinct()
    )
    base = (1.0 - damping) / max(1, nodes.count())
    x = nodes.withColumn("r", F.lit(base))
    for _ in range(0, max_steps, check_every):
        previous = x
        for _ in range(check_every):
            flow = (
                step.join(x.withColumnRenamed("v", "src"), "src")
                .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") * F.col("p")).alias("_in"))
            )
            x = nodes.join(flow, "v", "left").select(
                "v", (F.lit(base) + F.coalesce("_in", F.lit(0.0))).alias("r"))
        x = _cut(x)
        change = x.join(previous.withColumnRenamed("r", "_prev"), "v").agg(
            F.sum(F.abs(F.col("r") - F.col("_prev")))
        ).first()[0]
        if change is None or change < tol:
            total = x.select(F.sum("r")).scalar()
            return x.select(F.col("v").alias("station_id"), (F.col("r") / total).alias("score"))
    raise RuntimeError(f"scores still change by {change} after {max_steps} steps")
