"""A trie of the turns that conversations begin with: how many share each prefix, and what sharing it saves.

Conversations that begin alike can be processed once up to the point where they part. The trie has a node for every
distinct sequence of first turns.

It is built by van Emde Boas recursion. Sequences are cut at half depth. What stands above the cut gives every sequence
a cut prefix with a name of its own, and the sequences below are told apart by that name and their own turns. The upper
trie and the forests below it are cut again in the same way, all of one height at once, so a conversation of d turns
takes log2(d) steps. Totals take the way back: what a forest holds is grafted on to the turns above its cut.

Names are fingerprints of 128 bits that combine by exclusive or. Each turn's part depends on its depth, so the name of
a prefix is the name of its cut prefix combined with that of the rest. Steps work on a few numbers per turn, never on
texts, and no conversation or group of equal ones has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD_BREAKS, saved

# Steps over up to 2 ** PIECE turns in a row stay within a task. Longer conversations continue over pieces of this length.
PIECE = 10
# Turn numbers are sorted in ranges of this length.
RANGE = 1 << 16
# A node with more than this share of all nodes as children is joined apart; there are at most 1 / CROWDED of them.
CROWDED = 0.001
NODE = ["depth", "name1", "name2"]


def turn_keys(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Fingerprints of all turns: conv_id, depth (from 1), key1, key2 and words.

    Turns are ordered by number (null first), then role and text. A null role or text counts as empty. Rows without a
    conversation belong to none and are left out.
    """
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    rows = rows.withColumn("range", F.coalesce(F.floor(F.col("turn") / RANGE), F.lit(-(2**62))))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    size = F.size(F.filter(F.split("text", WORD_BREAKS), lambda w: w != "")).cast("bigint")
    keys = [F.xxhash64(F.lit(i), "role", F.lit("\n"), "text").alias(f"key{i}") for i in (1, 2)]
    placed = saved(rows.select("conv_id", "range", place.alias("place"), *keys, size.alias("words")), "turns")
    counts = placed.groupBy("conv_id", "range").agg(F.max("place").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    later = counts.withColumn("earlier", earlier).where("earlier > 0").drop("n")
    return placed.join(later, ["conv_id", "range"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).cast("bigint").alias("depth"), "key1", "key2", "words"
    )


def _carried(turns: DataFrame, columns: list[str], gather: Callable[[Column], Column], join: Callable[[Column, Column], Column], up: bool, deepest: int) -> DataFrame:
    """Combine each turn's columns with those of all turns above it in its conversation, or ``up`` from those below it."""
    place = F.col("depth") - 1
    steps = min(PIECE, max(deepest - 1, 0).bit_length())
    blocks = [f"block{i}" for i in reversed(range(steps))]
    rows = turns.withColumn("piece", F.shiftright(place, PIECE))
    for i in range(steps):
        rows = rows.withColumn(f"block{i}", F.shiftright(place, i + 1))
    rows = rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", *blocks)
    sums = {c: F.col(c) for c in columns}
    for i in range(steps):
        # Halves of a trie of height 2 ** (i + 1): the giving half hands its total over the cut to the other.
        below = place.bitwiseAND(1 << i) != 0
        gives, takes = (below, ~below) if up else (~below, below)
        whole = Window.partitionBy("conv_id", "piece", *blocks[: steps - i])
        for c in columns:
            handed = F.coalesce(gather(F.when(gives, F.col(c))).over(whole), F.lit(0))
            sums[c] = join(sums[c], F.when(takes, handed).otherwise(F.lit(0)))
    kept = [c for c in turns.columns if c not in columns]
    result = rows.select(*kept, "piece", *[sums[c].alias(c) for c in columns])
    if deepest > 1 << PIECE:
        pieces = rows.groupBy("conv_id", (F.col("piece") + 1).alias("depth")).agg(*[gather(F.col(c)).alias(c) for c in columns])
        pieces = _carried(pieces, columns, gather, join, up, ((deepest - 1) >> PIECE) + 1)
        beside = F.col("depth") - 2 if up else F.col("depth")
        handed = pieces.select("conv_id", beside.alias("piece"), *[F.col(c).alias(f"handed_{c}") for c in columns])
        result = result.join(handed, ["conv_id", "piece"], "left").select(
            *kept, "piece", *[join(F.col(c), F.coalesce(f"handed_{c}", F.lit(0))).alias(c) for c in columns]
        )
    return result.drop("piece")


def _ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, read in order, so that a large group needs no memory."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def batch_of(done):
            columns = list(zip(*done)) if done else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])

        for batch in batches:
            done = []
            keys = np.stack([batch.column(c).to_numpy() for c in NODE])
            ids = batch.column("conv_id").to_pylist()
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
            for at, to in zip(edges, edges[1:]):
                if at == to:
                    continue
                node = tuple(keys[:, at].tolist())
                if node != current:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids[at:to])).encode())
            yield batch_of(done)
        if current:
            yield batch_of([(*current, digest.hexdigest())])

    rows = last.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return rows.mapInArrow(digests, "depth bigint, name1 bigint, name2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id (the smallest of its conversations), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens and ends_sha256.

    ``turns`` are the fingerprints made by ``turn_keys``, numbered from 1 in each conversation. ``conversations`` lists
    further ids in its conv_id column; those without turns belong to the root alone. n_leaves and saved_tokens cover the
    node and all below it; a node saves the words of its last turn for every conversation but one. ends_sha256 covers the
    ids that end at the node. Without any conversation there is no node.
    """
    own = [F.xxhash64("depth", f"key{i}").alias(f"own{i}") for i in (1, 2)]
    marked = turns.select("conv_id", "depth", "words", *own).select("*", F.col("own1").alias("name1"), F.col("own2").alias("name2"))
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    rows = saved(_carried(marked, ["name1", "name2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b), False, deepest), "prefixes")

    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in NODE]))
    ends = saved(ends, "ends")

    above = [F.max(F.col(f"name{i}").bitwiseXOR(F.col(f"own{i}"))).alias(f"above{i}") for i in (1, 2)]
    grown = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), *above)
    none = F.lit(None).cast("bigint")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("bigint").alias(c) for c in NODE], "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"), none.alias("above1"), none.alias("above2")
    )
    grown = saved(grown.unionByName(root), "nodes")
    upper = [(F.col("depth") - 1).alias("depth"), F.col("above1").alias("name1"), F.col("above2").alias("name2")]
    children = grown.where("depth > 0").select(*upper).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(grown.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A node's own figures stand on the row of its smallest conversation. Summed up that conversation and then over all
    # conversations of a node, each counts once in every node above it.
    saves = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    figures = nodes.where("depth > 0").select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), saves)
    sums = ["n_leaves", "saved_tokens"]
    valued = rows.select("conv_id", *NODE).join(figures, ["conv_id", "depth"], "left").fillna(0, sums)
    grafted = _carried(valued, sums, F.sum, lambda a, b: a + b, True, deepest)
    totals = grafted.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in sums])
    everything = figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).select(
        *[F.lit(0).cast("bigint").alias(c) for c in NODE], F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens"
    )

    named = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id"), "n_children").where("n_children > 0")
    many = F.col("n_children") > CROWDED * nodes.count()
    crowded = F.broadcast(named.where(many).drop("n_children"))
    below = nodes.where("depth > 0").select(*upper, F.struct("depth", "name1", "name2").alias("node"))
    parents = below.join(crowded, NODE).unionByName(below.join(crowded, NODE, "left_anti").join(named.where(~many).drop("n_children"), NODE))
    parents = parents.select("node.*", "parent_conv_id")

    found = nodes.join(totals.unionByName(everything), NODE).join(parents, NODE, "left").join(_ends(ends), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
