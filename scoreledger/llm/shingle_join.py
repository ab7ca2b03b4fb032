"""Exact Jaccard join of documents on word shingles, as a blocked sparse matrix product.

Documents and shingles form a sparse incidence matrix whose product with its transpose holds the overlap of
every two documents. Only the columns that can matter are multiplied: two sets with similarity s share a
shingle among the first ``n - ceil(s * n) + 1`` of each set in any common order, and rare shingles come first
in the order used here, so passages that many documents share hardly ever meet. Overlaps are summed per pair
of documents, and pairs whose sum cannot reach the overlap that their sizes ask for are discarded. The few
pairs left are checked on their whole sets, so the links are exact.

A long set shows fewer. Rare shingles are ordered by hash, which is as good as drawing them at random, so the first
few hundred tell how many of all of them two sets share. What is looked at and asked for is set so that a similar pair
is missed with a chance below 2^-60, which is also what comparing hashes instead of words costs. Without this, chance
meetings of long texts would grow with the square of the corpus.

Large groups of near copies would have a pair for every two members. So each document is first compared only
with one hub per shared shingle, the document with the fewest shingles of its own. Documents joined through
hubs need no further comparison: the second product takes, for each shingle, only the documents outside its
largest component and looks for partners in other components. Texts with equal shingle sets count as one.

Each set also has a parity bitmap: a bit is on if an odd number of its shingles falls on it. Every shingle that
only one of two sets has flips one bit, so two bitmaps never differ in more bits than the sets in shingles.
Pairs whose bitmaps differ too much are discarded inside the join, before they become rows. Shingles that no other
document has are counted instead of put on the bitmap. A copy with many changes of its own then meets only the few
members of a large group that it can still be similar to, not every one of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import Shingler
from .tables import joined_in_place, saved

# Shingles found this often within one block of shingles are counted over all blocks, and the most frequent
# ones are ordered last. Their table is all that is sent to every task: 16 bytes for each, 2 MB at
# most. It decides only the order of columns, so the links do not depend on it.
FREQUENT_IN_BLOCK = 3
MOST_FREQUENT = 1 << 17
BLOCK = 4_000_000
# Sets that a task remembers in order to tell copies.
MOST_KNOWN = 100_000
# 64-bit words in a parity bitmap.
PARITY_WORDS = 8
PARITY = [f"parity{i}" for i in range(PARITY_WORDS)]
# By Hoeffding's bound, a sample of k shingles holds sqrt(DOUBT * k) fewer shared ones than expected with a chance of 2^-64.
DOUBT = 22.2
# Shingles looked at in a long set without frequent ones.
LOOKED_AT = 64


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles over all documents, rarest first."""

    def count(batches):
        shingler, held, n = Shingler(size), [], 0

        def flush():
            values, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= FREQUENT_IN_BLOCK
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(times[often].astype(np.int64))], ["shingle", "times"])

        for batch in batches:
            for value in batch.column(0):
                held.append(shingler(value.as_py()))
                n += len(held[-1])
                if n >= BLOCK:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    counted = docs.select("text").mapInArrow(count, "shingle bigint, times bigint")
    top = counted.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).collect()
    return np.array([r["shingle"] for r in reversed(top)], dtype=np.int64).view(np.uint64)


def _node(found: np.ndarray) -> int | None:
    """Fingerprint of a whole set; null for an empty one."""
    mixed = found * np.uint64(0xD6E8FEB86659FD93) ^ (found >> np.uint64(23))
    return int(np.bitwise_xor.reduce(mixed)) - 2**63 if len(found) else None


def _parity(found: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set as PARITY_WORDS integers."""
    times = np.bincount((found >> np.uint64(11)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((times & 1).astype(np.uint8), bitorder="little").view("<i8")


def _parity_of(shingle: str) -> list[Column]:
    """The same bitmap of a group's shingles, as one aggregate for each word."""
    place = F.shiftrightunsigned(shingle, 11).bitwiseAND(F.lit(64 * PARITY_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    return [F.bit_xor(F.when(F.shiftright(place, 6) == i, bit).otherwise(F.lit(0).cast("bigint"))) for i in range(PARITY_WORDS)]


def _kept(n: int, rare: int, percent: int) -> tuple[int, int]:
    """How many shingles of a set of n must be looked at, and how many of them a similar set shares at least.

    All but ``100 - percent`` percent of the n are shared. If these others are all among the ``rare`` ones, at least a
    share ``sure`` of the rare ones is common to both sets.
    """
    whole = n - -(-percent * n // 100) + 1
    sure = 1 - (100 - percent) * n / (100 * rare) if rare else 0
    if sure > 0:
        few = int(np.ceil(LOOKED_AT * (percent / 100 / sure) ** 2))
        if few < min(whole, rare):
            return few, max(1, int(np.ceil(few * sure - np.sqrt(DOUBT * few))))
    return whole, 1


def signatures(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: n_shingles, ``node`` (a fingerprint of the whole set; null if empty), a parity bitmap (of the whole
    set, or, if all rare shingles are looked at, of those not looked at), the shingles to join on, split into ``rare`` and ``common``, ``seen``, their number, ``asked``, how many of them a similar
    set must share, and ``reach``, the place of the last of them in the common order. Copies within a task carry these
    only once, as far as it remembers them."""
    order = np.argsort(frequent)
    by_value = frequent[order]

    def sign(batches):
        shingler, known = Shingler(size), set()
        for batch in batches:
            n, nodes, parity, rare, common, reach, seen, asked = [], [], [], [], [], [], [], []
            if len(known) > MOST_KNOWN:
                known.clear()
            for value in batch.column(1):
                found = shingler(value.as_py())
                n.append(len(found))
                node = _node(found)
                nodes.append(node)
                if node is None or node in known:
                    parity.append([None] * PARITY_WORDS)
                    for column in (rare, common, reach, seen, asked):
                        column.append(None)
                    continue
                known.add(node)
                if len(by_value):
                    at = np.minimum(np.searchsorted(by_value, found), len(by_value) - 1)
                    often = by_value[at] == found
                    keep, least = _kept(len(found), int((~often).sum()), percent)
                    few = found[~often][:keep]
                    places = np.sort(order[at[often]])[: keep - len(few)]
                    many = frequent[places]
                else:
                    keep, least = _kept(len(found), len(found), percent)
                    few, many, places = found[:keep], found[:0], found[:0]
                seen.append(len(few) + len(many))
                asked.append(least)
                # Rare shingles are ordered by value and come before all frequent ones.
                reach.append(int(places[-1]) if len(places) else int(few[-1] >> np.uint64(1)) - 2**63)
                bits = _parity(found)
                if len(places):
                    bits = bits ^ _parity(few) ^ _parity(many)
                parity.append(bits.tolist())
                rare.append(few.view(np.int64))
                common.append(many.view(np.int64))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(rare, lists), pa.array(common, lists)]
                + [pa.array(c, pa.int64()) for c in (reach, seen, asked)]
                + [pa.array([p[i] for p in parity], pa.int64()) for i in range(PARITY_WORDS)],
                ["id", "n_shingles", "node", "rare", "common", "reach", "seen", "asked", *PARITY],
            )

    bitmap = ", ".join(f"{c} bigint" for c in PARITY)
    return docs.select("id", "text").mapInArrow(sign, f"id bigint, n_shingles bigint, node bigint, rare array<bigint>, common array<bigint>, reach bigint, seen bigint, asked bigint, {bitmap}")


def _links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough. Reads one text of each set that occurs in a pair."""

    def whole(batches):
        shingler = Shingler(size)
        for batch in batches:
            rows = [(node.as_py(), shingler(value.as_py())) for node, value in zip(batch.column(0), batch.column(1))]
            rows = [(node, found) for node, found in rows if _node(found) == node]  # ids may repeat with another text
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in rows], pa.int64()), pa.array([f.view(np.int64) for _, f in rows], pa.list_(pa.int64()))], ["node", "shingles"]
            )

    pairs = saved(pairs, "candidates")
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", F.col("first").alias("id")), "needed")
    sets = saved(joined_in_place(docs, needed, "id").select("node", "text").mapInArrow(whole, "node bigint, shingles array<bigint>"), "sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    similar = pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
    return saved(similar.select("a", "b"), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key reachable over links.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer than ``size`` words is one
    shingle; a null or blank text has none, links with nothing and is its own component. Two documents link
    if their sets overlap by ``percent`` or more of their union.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    frequent = frequent_shingles(docs, size)
    signed = saved(signatures(docs, frequent, size, percent), "shingles")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n"), *[F.max(c).alias(c) for c in ("reach", "seen", "asked", *PARITY)])

    # Columns that hold one document only cannot add to any overlap.
    rare = signed.select("node", F.explode("rare").alias("shingle"))
    of = Window.partitionBy("shingle")
    rare = rare.withColumn("low", F.min("node").over(of)).withColumn("high", F.max("node").over(of)).where("low < high").select("node", "shingle")
    shared = saved(rare.unionByName(signed.select("node", F.explode("common").alias("shingle"))).distinct(), "incidence")

    # A shingle looked at in one document only may still lie behind those looked at in another, but not in one whose
    # looked-at shingles reach further. With those, at most ``most`` of its n shingles can overlap, and it has to share
    # ``asked`` of those looked at.
    met = shared.groupBy("node").agg(F.count(F.lit(1)).alias("met"), *[c.alias(f"met_{p}") for p, c in zip(PARITY, _parity_of("shingle"))]).join(nodes, "node")
    unseen = (F.col("n") - F.col("seen")).alias("unseen")
    # Where all rare shingles were looked at, the bitmap is that of the shingles found elsewhere, and ``alone`` counts the others.
    all_rare = F.col("reach") >= 0
    alone = F.when(all_rare, F.col("seen") - F.col("met")).otherwise(0).alias("alone")
    parity = [F.when(all_rare, F.col(p).bitwiseXOR(F.col(f"met_{p}"))).otherwise(F.col(p)).alias(p) for p in PARITY]
    sizes = saved(met.select("node", "first", "n", "reach", "asked", unseen, (F.col("n") - F.col("seen") + F.col("met")).alias("most"), (F.col("met") >= F.col("asked")).alias("enough"), alone, *parity), "set-sizes")
    bounds = ["n", "most", "reach", "enough"]
    bounded = shared.join(sizes.select("node", *bounds), "node")

    def shorter(x, y, column):
        """A column of that document of a pair whose looked-at shingles end first."""
        return F.when(F.col(f"{x}reach") <= F.col(f"{y}reach"), F.col(f"{x}{column}")).otherwise(F.col(f"{y}{column}"))

    def possible(x, y):
        """Whether the sets of two documents can be similar enough."""
        (n1, most1, reach1), (n2, most2, reach2) = ([F.col(f"{side}{c}") for c in ("n", "most", "reach")] for side in (x, y))
        most = F.when(reach1 < reach2, most1).when(reach1 > reach2, most2).otherwise(F.greatest(most1, most2))
        overlap = F.least(most, n1, n2)
        return shorter(x, y, "enough") & (100 * overlap >= percent * (n1 + n2 - overlap))

    def close(x, y):
        """Whether the bitmaps of two documents allow their sets to be similar enough."""
        # Two sets differ in all shingles counted as alone if both were looked at for all rare ones. Otherwise the set that was
        # not may hold those of the other one.
        alone = F.col(f"{x}.alone") + F.col(f"{y}.alone")
        apart = sum((F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in PARITY), F.when((F.col(f"{x}.reach") >= 0) == (F.col(f"{y}.reach") >= 0), alone).otherwise(-alone))
        # Similar sets differ in at most this share of their shingles.
        return (100 + percent) * apart <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    # The hub of a column is the document with the largest part of its shingles in others.
    hubs = bounded.groupBy("shingle").agg(F.max(F.struct(F.col("most") / F.col("n"), "node", *bounds)).alias("hub"))
    stars = bounded.join(hubs, "shingle").where((F.col("node") != F.col("hub.node")) & possible("", "hub."))
    stars = stars.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()
    bitmaps = sizes.select("node", "n", "reach", "alone", *PARITY)
    stars = stars.join(bitmaps.alias("x"), F.col("a") == F.col("x.node")).join(bitmaps.alias("y"), F.col("b") == F.col("y.node")).where(close("x", "y"))
    near_hub = _links(stars.select("a", "b"), docs, sizes, size, percent)
    joined = connected_components(near_hub)

    # Pairs from different components. At least one of the two lies outside the largest component of the column.
    placed = saved(shared.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component"), "incidence")
    parts = placed.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("members"))
    mixed = parts.groupBy("shingle").agg(F.max(F.struct("members", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    members = saved(placed.join(mixed.drop("parts"), "shingle").join(sizes.drop("first"), "node"), "mixed-columns")
    x, y = members.where("part != largest").alias("x"), members.alias("y")
    between = (
        x.join(
            y,
            (F.col("x.shingle") == F.col("y.shingle"))
            & ((F.col("y.part") == F.col("y.largest")) | (F.col("x.part") < F.col("y.part")))
            & possible("x.", "y.")
            & close("x", "y"),
        )
        .groupBy(
            F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"), (F.col("x.n") + F.col("y.n")).alias("total"),
            shorter("x.", "y.", "asked").alias("asked"), shorter("x.", "y.", "unseen").alias("unseen"),
        )
        .agg(F.count(F.lit(1)).alias("overlap"))
    )
    # The overlap still missing must fit into the columns that were not multiplied.
    need = percent * F.col("total") / (100.0 + percent) - 1e-6
    between = between.where((F.col("overlap") >= F.col("asked")) & (F.col("overlap") + F.col("unseen") >= need)).select("a", "b")
    others = _links(between, docs, sizes, size, percent)
    whole_graph = connected_components(near_hub.unionByName(others))

    placed_nodes = nodes.join(whole_graph, "node", "left").withColumn("part", F.coalesce("component", "node"))
    lowest = placed_nodes.groupBy("part").agg(F.min("first").alias("component_id"))
    by_node = placed_nodes.join(lowest, "part").select("node", "component_id")
    return signed.select("id", "n_shingles", "node").join(by_node, "node", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
