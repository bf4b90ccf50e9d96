"""A tree of how conversations begin: each node is a sequence of turns that some conversations share.

Totals over subtrees are found by centroid decomposition. A component of the tree is split at a node with
at least half of its weight; the total of what hangs there is added along the path from that node up to
the component's top; the parts that remain are split again. So long chains cost no more passes than
bushy trees. Small subtrees are handled by one task each, and count as one total for the next larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import join_groups, words
from orderlens.session import materialize, ship_package

#: Subtrees with up to this many turns, repeated ones included, are handled within one task.
SUBTREE_TURNS = 20_000
#: The next larger subtrees have up to this many times as many turns, and so on.
GROWTH = 32
#: A block of conversation ids holds those that agree in all but the last bits.
BLOCK_BITS = 12


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """For each node, the sum of the rows of ``own`` over its subtree.

    Nodes come by rising depth; ``parent`` is -1 for a root. ``weight`` of a node must be at least
    that of all its children together, and more than that of each of them.
    """
    n = len(parent)
    total, weight, top, alive = np.zeros_like(own), weight.copy(), np.arange(n), np.ones(n, bool)
    edges = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
    levels = [np.arange(a, b) for a, b in zip(edges[:-1], edges[1:])]
    for level in levels:
        top[level] = np.where(parent[level] < 0, level, top[parent[level]])
    while alive.any():
        centroid = np.full(n, -1)
        heavy = np.flatnonzero(alive & (2 * weight >= weight[top]))
        centroid[top[heavy]] = heavy  # heavy nodes are a path down from the top; the deepest is written last
        below, new_top = np.zeros(n, bool), top.copy()
        for level in levels:
            up, at_centroid = parent[level], centroid[top[level]] == level
            inside = alive[level] & (up >= 0) & (top[level] == top[up]) & below[up]
            below[level] = inside | (alive[level] & at_centroid)
            new_top[level] = np.where(inside, np.where(centroid[top[up]] == up, level, new_top[up]), new_top[level])
        hung = np.zeros_like(own)
        np.add.at(hung, top[below], own[below])
        at = np.unique(centroid[centroid >= 0])
        sums, load, component, step = hung[top[at]], weight[at], top[at], at.copy()
        while len(step):
            total[step] += sums
            more = step != component
            sums, load, component, step = sums[more], load[more], component[more], parent[step[more]]
            weight[step] -= load
        alive[at] = False
        top = new_top
    return total


def _roll_up(table: pa.Table) -> pa.Table:
    """Totals for the nodes of whole components; ``is_top`` marks those whose parent isn't among them."""
    table = table.sort_by([("depth", "ascending"), ("conv_id", "ascending")])
    conv, depth, up = (table.column(c).to_numpy() for c in ("conv_id", "depth", "parent"))
    place = {node: i for i, node in enumerate(zip(conv.tolist(), depth.tolist()))}
    is_top = table.column("is_top").to_numpy()
    parent = np.array([-1 if t else place[p, d - 1] for t, p, d in zip(is_top.tolist(), up.tolist(), depth.tolist())])
    own = np.stack([table.column(c).to_numpy() for c in ("n_leaves", "saved_tokens")], axis=1)
    total = subtree_totals(parent, depth, table.column("weight").to_numpy(), own)
    return pa.table({"conv_id": conv, "depth": depth, "parent": up, "is_top": is_top, "n_leaves": total[:, 0], "saved_tokens": total[:, 1]})


def _ends(paths: DataFrame) -> DataFrame:
    """For each node (node, depth) at which conversations end, a digest of their ids in order.

    Ids are joined in blocks first, so a node at which very many conversations end is read as few
    long strings, one after another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) != last:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = (node, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), d)) for d in done], schema)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), (*last, digest.hexdigest())))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    blocks = paths.where("depth = n_turns").groupBy("node", "depth", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block").mapInArrow(
        run, "conv_id long, depth long, ends_sha256 string")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, 0 included, with the node it is at: conv_id, depth, n_turns, node, parent, ..."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("said"), "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.size(words(F.col("text"))).cast("long").alias("words"))
    start = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(0).cast("long").alias("h1"),
        F.lit(0).cast("long").alias("h2"), F.lit(0).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = start.unionByName(said).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    keyed = placed.select(
        "conv_id", "depth", "words", (F.count("*").over(Window.partitionBy("conv_id")) - 1).alias("n_turns"),
        F.bit_xor(F.xxhash64("depth", "h1", "h2")).over(so_far).alias("k1"), F.bit_xor(F.xxhash64("h2", "depth", "h1")).over(so_far).alias("k2"))
    keyed = materialize(keyed.withColumn("key", F.struct("depth", "k1", "k2")).drop("k1", "k2"), "conversation-paths")
    nodes = materialize(keyed.groupBy("key").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")), "nodes")
    return join_groups(keyed, nodes, "key", "n_convs", "conv_id").drop("key")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared beginnings of ``turns`` (conv_id, turn, role, text), one row for each node.

    Turns are ordered by ``turn``, NULL first; equal ones in an order that depends on role and text alone.
    NULL roles and texts are empty; rows with a NULL conv_id don't count. ``conversations`` (conv_id) may name
    conversations without any turn. Returns conv_id (the smallest of the node's conversations), depth (turns from
    the start; 0 for the root), parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that needn't be
    processed again when each shared beginning is processed once) and ends_sha256 (a digest of the ids of
    conversations that end there). Without conversations there is no node.
    """
    ship_package(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    paths = materialize(_paths(turns, ids), "conversation-nodes")
    # Weights fall along a path, so nodes of one round are next to each other there, and the first is their component's top.
    rounds = F.greatest(F.ceil(F.log(float(GROWTH), F.col("weight") / SUBTREE_TURNS) - 1e-9), F.lit(0)).alias("round")
    path = Window.partitionBy("conv_id").orderBy("depth")
    first = Window.partitionBy("conv_id", "round").orderBy("depth")
    owned = paths.select("*", rounds).withColumns({
        "parent": F.lag("node").over(path), "top": F.first(F.struct("node", "depth")).over(first)}).where("conv_id = node").drop("node", "n_turns")
    children = owned.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(
        owned.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "tree-nodes")

    sizes = {r["round"]: r.n for r in nodes.groupBy("round").agg(F.count("*").alias("n")).collect()}
    done = None
    for k in sorted(sizes):
        own = nodes.where(F.col("round") == k).select(
            "conv_id", "depth", F.coalesce("parent", F.lit(-1).cast("long")).alias("parent"), "weight", "top",
            (F.col("top") == F.struct(F.col("conv_id").alias("node"), "depth")).alias("is_top"),
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
        if done is not None:
            hung = done.where("is_top").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
                F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
            own = own.join(hung, ["conv_id", "depth"], "left").withColumns({
                "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))}).drop("more_leaves", "more_saved")
        bucket = F.pmod(F.xxhash64("top"), F.lit(1 + sizes[k] // SUBTREE_TURNS))
        rolled = materialize(own.withColumn("bucket", bucket).drop("top").groupBy("bucket").applyInArrow(
            _roll_up, "conv_id long, depth long, parent long, is_top boolean, n_leaves long, saved_tokens long"), "subtree-totals")
        done = rolled if done is None else done.unionByName(rolled)
    if done is None:
        done = nodes.select("conv_id", "depth", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    totals = done.select("conv_id", "depth", "n_leaves", "saved_tokens")
    return nodes.join(totals, ["conv_id", "depth"]).join(_ends(paths), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
