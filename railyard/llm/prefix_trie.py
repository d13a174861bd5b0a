"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node.  A node is named by a 128-bit
digest of its turns: each turn's hash is salted with its place, and a running
exclusive-or over a conversation names all its prefixes.  Conversations are numbered
in pieces of a range partitioning, so a very long one is spread over many tasks, and
only digests are shuffled, never texts.  Sums over subtrees come from parallel tree
contraction.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import stored
from railyard.llm.tree_contraction import subtree_totals

EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def _after_earlier_pieces(rows: DataFrame, sums: dict) -> DataFrame:
    """Add to rows (conv, part, ...) each aggregate of ``sums`` over the conversation's earlier parts."""
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv", "part").agg(*[total.alias(f"_{name}") for name, (total, _) in sums.items()])
    before = pieces.select("conv", "part", *[
        F.coalesce(over(F.col(f"_{name}")).over(earlier), F.lit(0)).alias(name) for name, (_, over) in sums.items()])
    return rows.join(before, ["conv", "part"])


def turn_prefixes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per turn: conv, depth, node (the prefix ending there), parent, chars (of the last text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    order = ["at", "role", "one", "two"]
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("at"), role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"),
        F.char_length(text).cast("bigint").alias("chars"))
    rows = stored(rows.repartitionByRange("conv", *order).withColumn("part", F.spark_partition_id()), "turns")
    piece = Window.partitionBy("conv", "part").orderBy(*order)
    placed = _after_earlier_pieces(rows, {"before": (F.count(F.lit(1)), F.sum)})
    depth = (F.col("before") + F.row_number().over(piece)).alias("depth")
    placed = stored(placed.select("conv", "part", "chars", "one", "two", depth).select(
        "conv", "part", "depth", "chars",
        F.xxhash64("one", "depth").alias("one"), F.xxhash64("two", "depth").alias("two")), "turns")
    so_far = Window.partitionBy("conv", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = _after_earlier_pieces(placed, {"a": (F.bit_xor("one"), F.bit_xor), "b": (F.bit_xor("two"), F.bit_xor)})
    named = joined.withColumn("a", F.col("a").bitwiseXOR(F.bit_xor("one").over(so_far))).withColumn(
        "b", F.col("b").bitwiseXOR(F.bit_xor("two").over(so_far)))
    parent = F.struct(F.col("a").bitwiseXOR(F.col("one")).alias("a"), F.col("b").bitwiseXOR(F.col("two")).alias("b"))
    return named.select("conv", "depth", F.struct("a", "b").alias("node"),
                        F.when(F.col("depth") > 1, parent).otherwise(_root()).alias("parent"), "chars")


def _root():
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def member_digests(members: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of each node's ``conv`` ids, ascending, joined by commas.

    Ids are sorted and turned into text in ranges, so a node with very many
    members is spread over many tasks; the last step only feeds ready pieces of
    text to the hash, one after another.
    """

    def pieces(batches):
        for batch in batches:
            a, b, conv = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(a):
                continue
            starts = np.concatenate([[0], np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1])
            texts = [",".join(map(str, part)) for part in np.split(conv, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[starts]), pa.array(b[starts]), pa.array(conv[starts]), pa.array(texts)],
                names=["a", "b", "first", "ids"])

    def digests(batches):
        held, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == held:
                    state.update(b"," + ids.encode())
                    continue
                if held is not None:
                    done.append((*held, state.hexdigest()))
                held, state = (a, b), hashlib.sha256(ids.encode())
            yield rows_of(done)
        if held is not None:
            yield rows_of([(*held, state.hexdigest())])

    def rows_of(done):
        a, b, digest = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
            names=["a", "b", "digest"])

    ids = members.select("node.a", "node.b", "conv")
    kind = ids.schema["conv"].dataType.simpleString()
    text = ids.repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv").mapInArrow(
        pieces, f"a bigint, b bigint, first {kind}, ids string")
    return text.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        digests, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), "digest")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    Columns: ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id``
    (null at the root), ``n_convs`` (conversations that start so), ``n_children``,
    ``n_leaves`` (childless nodes below or at it), ``saved_tokens`` (characters of
    turns that would be stored once instead of in every conversation, over the
    subtree) and ``ends_sha256`` (digest of the ids of conversations that end here).

    Conversation ids are whole numbers; rows without one are left out.  Turns
    stand in order of ``turn_col``, null first; equal ones in order of role and then
    of a hash of the text, repeated rows counting as turns of their own.  A null role
    or text is the same as an empty one.  ``conversations`` (one column) may name
    further conversations, which have no turns.  Without conversations the
    result is empty.
    """
    prefixes = stored(turn_prefixes(turns, conv_col, turn_col, role_col, text_col), "prefixes")
    known = [prefixes.groupBy("conv").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))]
    if conversations is not None:
        known.append(conversations.select(F.col(conversations.columns[0]).alias("conv"),
                                          F.lit(None).cast(prefixes.schema["node"].dataType).alias("node"))
                     .where("conv is not null"))
    ends = stored(reduce(DataFrame.unionByName, known).groupBy("conv").agg(
        F.coalesce(F.max("node"), _root()).alias("node")), "ends")
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast(prefixes.schema["node"].dataType).alias("parent"),
        F.lit(0).cast("bigint").alias("depth"), "conv", "n_convs", F.lit(0).cast("bigint").alias("chars"))
    nodes = stored(prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").cast("bigint").alias("depth"), F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"), F.first("chars").alias("chars")).unionByName(root), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("_of")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, F.col("node") == F.col("_of"), "left").drop("_of").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    totals = subtree_totals(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(parents, "parent", "left").join(member_digests(ends), "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
