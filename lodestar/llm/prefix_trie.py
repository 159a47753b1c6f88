"""The prefix trie of all conversations: what they share from the start, and what a cache of it would save.

A node stands for one sequence of first turns. Its key is the exclusive-or of 128-bit hashes of the turns
with their places, so nodes are found by one running aggregate and one grouping, and a parent's key
follows from its child's. What a whole subtree adds up to comes from an Euler tour: every node has an
arc on entering and one on leaving, each pointing to the next arc of a walk around the trie. Ranking
that list adds up values from each arc to the end, and a subtree is the difference between its two arcs.

The list is ranked in two steps. Arcs are sorted so that neighbours in the tour mostly lie together;
each task follows the pointers inside a batch at once, which leaves the few arcs where the tour enters a
batch. These are ranked by pointer jumping, in rounds that double the distance covered. Neither
deep tries nor nodes with many children lengthen a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scans import join_unique, places, running
from lodestar.llm.storage import stored

END = -1
IDS_PER_PIECE = 50_000
ARC_SCHEMA = "arc bigint, head boolean, leaves bigint, saved bigint, next bigint"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    `turns`: conv_id, place (from 1, without gaps), role, text; `conversations`: every conv_id once, also those
    without turns. Nodes: node, conv_id (smallest member), depth, n_convs, words, parent (a struct that equals
    the parent's `key`), key. Ends: key, conv_id.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(lane), "place", *said) for lane in (1, 2)]
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    steps = turns.select("conv_id", F.col("place").cast("bigint").alias("depth"), hashes[0].alias("h1"), hashes[1].alias("h2"), words.alias("words"))
    nothing = F.lit(0).cast("bigint")
    steps = steps.unionByName(conversations.select("conv_id", *[nothing.alias(c) for c in ("depth", "h1", "h2", "words")]))
    steps = running(steps, "conv_id", ["depth"], "p1", F.col("h1"), F.bit_xor, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    steps = stored(running(steps, "conv_id", ["depth"], "p2", F.col("h2"), F.bit_xor, F.bit_xor, lambda a, b: a.bitwiseXOR(b)))
    nodes = steps.groupBy("depth", "p1", "p2").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                                   F.max("words").alias("words"), F.max("h1").alias("h1"), F.max("h2").alias("h2"))
    key = F.struct("depth", "p1", "p2")
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("p1").bitwiseXOR(F.col("h1")).alias("p1"), F.col("p2").bitwiseXOR(F.col("h2")).alias("p2"))
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "conv_id", "depth", "n_convs", "words", parent.alias("parent"), key.alias("key")))
    last = steps.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    return nodes, stored(steps.join(last, ["conv_id", "depth"]).select(key.alias("key"), "conv_id"))


def tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: arc, next, leaves, saved, and conv_id, depth to sort them by.

    Arc 2n enters node n and arc 2n + 1 leaves it. `children`: node, parent_node, place (among its siblings).
    """
    first = children.where("place = 1").select(F.col("parent_node").alias("node"), F.col("node").alias("child"))
    after = children.select("parent_node", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    onward = children.join(after, ["parent_node", "place"], "left").select("node", "parent_node", "sibling")
    n = nodes.join(first, "node", "left").join(onward, "node", "left")
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    nothing = F.lit(0).cast("bigint")
    arcs = F.array(
        F.struct(enter.alias("arc"), F.coalesce(2 * F.col("child"), leave).alias("next"), F.col("child").isNull().cast("bigint").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent_node") + 1, F.lit(END)).alias("next"), nothing.alias("leaves"), nothing.alias("saved")))
    return n.select("conv_id", "depth", F.inline(arcs))


def follow_inside(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every arc of a batch: sums up to the last arc that the tour reaches inside it, and the arc that follows."""
    for batch in batches:
        arc, after, leaves, saved = (np.asarray(batch.column(i)) for i in range(4))
        order = np.argsort(arc)
        at = order[np.minimum(np.searchsorted(arc, after, sorter=order), len(arc) - 1)] if len(arc) else order
        inside = arc[at] == after if len(arc) else np.zeros(0, bool)
        head = np.ones(len(arc), bool)
        head[at[inside]] = False
        jump, leaves, saved, after = np.where(inside, at, END), leaves.copy(), saved.copy(), after.copy()
        while (going := np.flatnonzero(jump != END)).size:
            to = jump[going]
            leaves[going], saved[going], after[going], jump[going] = leaves[going] + leaves[to], saved[going] + saved[to], after[to], jump[to]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (arc, head, leaves, saved, after)], ["arc", "head", "leaves", "saved", "next"])


def rank_list(arcs: DataFrame) -> DataFrame:
    """Sums of `leaves` and `saved` from every arc to the end of the list: arc, leaves, saved."""
    near = arcs.orderBy("conv_id", "depth", "arc").select("arc", "next", "leaves", "saved")
    local = stored(near.mapInArrow(follow_inside, ARC_SCHEMA))
    heads = stored(local.where("head").select("arc", "next", "leaves", "saved"))
    while not (going := heads.where(F.col("next") != END)).isEmpty():
        to = heads.select(F.col("arc").alias("next"), *[F.col(c).alias(f"{c}_on") for c in ("next", "leaves", "saved")])
        sums = [(F.col(c) + F.col(f"{c}_on")).alias(c) for c in ("leaves", "saved")]
        heads = stored(going.join(to, "next").select("arc", F.col("next_on").alias("next"), *sums).unionByName(heads.where(F.col("next") == END)))
    rest = heads.select(F.col("arc").alias("next"), F.col("leaves").alias("leaves_on"), F.col("saved").alias("saved_on"))
    return local.join(rest, "next", "left").select("arc", *[(F.col(c) + F.coalesce(f"{c}_on", F.lit(0))).alias(c) for c in ("leaves", "saved")])


def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows to one text for each node of a batch, which states where it starts."""
    for batch in batches:
        node, conv = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for first in range(0, len(node), IDS_PER_PIECE):
            some, ids = node[first : first + IDS_PER_PIECE], conv[first : first + IDS_PER_PIECE]
            starts = np.flatnonzero(np.diff(some, prepend=some[0] - 1))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(some[starts]), pa.array(ids[starts]), pa.array(texts)], ["node", "first_id", "ids"])


def hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's texts joined by commas; they arrive in order, one after the other."""
    current, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            if node != current:
                if digest is not None:
                    nodes.append(current), hashes.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations ending at each node, ascending and joined by commas.

    Such a hash can only be taken from front to end. The ids are sorted and joined in parallel, so that the one
    task of a node reads a few long texts, each once, and keeps none.
    """
    pieces = ends.orderBy("node", "conv_id").select("node", "conv_id").mapInArrow(join_ids, "node bigint, first_id bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(hash_pieces, "node bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    Input as for `prefix_nodes`: null roles and texts count as empty ones. Without any conversation there is
    no node. `saved_tokens` counts, over a node's subtree, the words that are said again by later members.
    """
    nodes, ends = prefix_nodes(turns, conversations)
    parents = nodes.select(F.col("key").alias("parent"), F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    children = join_unique(nodes.select("node", "conv_id", "parent"), parents, ["parent"]).drop("parent")
    children = stored(places(children, "parent_node", ["conv_id", "node"]))
    sums = rank_list(tour(nodes, children.select("node", "parent_node", "place")))
    whole = sums.groupBy(F.floor(F.col("arc") / 2).cast("bigint").alias("node")).agg(*[
        F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))])
    hashes = end_hashes(join_unique(ends, nodes.select("key", "node"), ["key"]).select("node", "conv_id"))
    counts = children.groupBy(F.col("parent_node").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    found = nodes.join(children.select("node", "parent_conv_id"), "node", "left").join(counts, "node", "left").join(whole, "node").join(hashes, "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
