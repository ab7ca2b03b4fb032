"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits space again and again at the median of a random projection. Vectors near a split go to both
sides, so two near vectors rarely part, and several trees make a miss rarer still. Vectors are compared only
within leaves, exactly and in double precision. The trees are fitted on a bounded sample, but every vector
passes through every tree.

Leaves are cut into blocks of bounded size and every two blocks of a leaf meet in one task, so a large group
of near copies spreads over many tasks. Tasks return counts per vector and a few links that keep its
component connected, never all pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import saved

TREES = 6
# Numbers in the sample that the trees are fitted on, such as 65,536 vectors of 64 dimensions.
SAMPLE_NUMBERS = 1 << 22
LEAF = 500
BLOCK = 2_048
# A split is made only where the sample still has this many vectors.
LEAST_SAMPLE = 24
# Distance from a split, as a part of the typical distance of two linked vectors along it, within which a vector goes to
# both sides. Two linked vectors part in all trees with a chance below one in a thousand.
SPILL = 0.4


class Tree:
    """Splits as arrays; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, depth: int, margin: float, seed: int):
        random = np.random.default_rng(seed)
        self.splits: dict[int, tuple[np.ndarray, float]] = {}
        self.margin = margin
        todo = [(0, 0, sample)]
        while todo:
            node, level, x = todo.pop()
            if level == depth or len(x) < LEAST_SAMPLE:
                continue
            way = random.normal(size=sample.shape[1])
            way /= np.linalg.norm(way)
            at = x @ way
            middle = float(np.median(at))
            left, right = x[at <= middle + margin], x[at > middle - margin]
            if max(len(left), len(right)) > 0.9 * len(x):
                continue  # nothing but near copies
            self.splits[node] = way, middle
            todo += [(2 * node + 1, level + 1, left), (2 * node + 2, level + 1, right)]

    def leaves(self, x: np.ndarray) -> list[list[int]]:
        """The leaves that each row reaches."""
        out: list[list[int]] = [[] for _ in x]
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if node not in self.splits:
                for r in rows:
                    out[r].append(node)
                continue
            way, middle = self.splits[node]
            at = x[rows] @ way
            todo += [(2 * node + 1, rows[at <= middle + self.margin]), (2 * node + 2, rows[at > middle - self.margin])]
        return out


def _unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(left: pd.DataFrame, right: pd.DataFrame | None, leaf: int, cosine: float) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one: per vector the copies it links with and one link.

    Vectors can meet in several leaves. A link counts only in the lowest leaf that both are in. ``root`` is the
    lowest node linked with over any number of steps inside the block.
    """
    both = left if right is None else pd.concat([left, right], ignore_index=True)
    x, n = _unit(both["vector"]), len(left)
    a, b = (slice(None), slice(None)) if right is None else (slice(0, n), slice(n, None))
    near = x[a] @ x[b].T >= cosine
    if right is None:
        np.fill_diagonal(near, False)
    earlier = [[v for v in leaves if v < leaf] for leaves in both["leaves"]]
    place = {v: i for i, v in enumerate({v for e in earlier for v in e})}
    seen = np.zeros((len(both), len(place)), np.float32)
    for row, e in enumerate(earlier):
        seen[row, [place[v] for v in e]] = 1
    new = near & ~(seen[a] @ seen[b].T > 0)
    copies = both["copies"].to_numpy(np.int64)
    nodes = both["node"].to_numpy(np.int64)
    links = np.zeros(len(both), np.int64)
    links[a] += new @ copies[b]
    if right is not None:
        links[b] += copies[a] @ new
    root = nodes.copy()
    linked_a, linked_b = np.nonzero(near)
    linked_a, linked_b = np.arange(len(both))[a][linked_a], np.arange(len(both))[b][linked_b]
    while True:
        before = root.copy()
        np.minimum.at(root, linked_a, before[linked_b])
        np.minimum.at(root, linked_b, before[linked_a])
        if (root == before).all():
            break
    found = (links > 0) | (root != nodes)
    return pd.DataFrame({"node": nodes[found], "links": links[found], "root": root[found]})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row per vector: key, n_links, component_id (the smallest key reachable over links) and kept.

    Vectors link if their labels are equal and their cosine is at least ``cosine``. A vector that is null,
    empty, zero or has a null or non-finite component links with nothing, and so does one without a label.
    """
    limit = float(np.finfo(np.float64).max)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= limit)) & F.exists("vector", lambda v: v != 0), F.lit(False)))
    # Equal vectors meet by two hashes of their label and values.
    marks = [F.xxhash64(F.lit(i), "label", "vector").alias(f"h{i}") for i in (1, 2)]
    marked = usable.select("id", "label", "vector", *marks)
    classes = saved(marked.groupBy("h1", "h2").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors")

    # Only vectors with equal labels meet, so the most frequent label decides how small the leaves have to be.
    labelled = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("longest"))
    most, longest = labelled.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.max("longest"), F.lit(1))).first()
    sample = [r["vector"] for r in classes.orderBy(F.xxhash64("node")).limit(max(1, SAMPLE_NUMBERS // longest)).select("vector").collect()]
    sizes = {len(v) for v in sample}
    forest: dict[int, list[Tree]] = {}
    for size in sizes:
        x = _unit([v for v in sample if len(v) == size])
        depth = int(np.ceil(np.log2(max(1.0, most / LEAF))))
        # Two vectors at the threshold differ by a length of sqrt(2 - 2 * cosine), so their projections differ
        # by about that over the root of the dimensions.
        margin = SPILL * float(np.sqrt((2 - 2 * cosine) / size))
        forest[size] = [Tree(x, depth, margin, seed) for seed in range(TREES)]
    span = 1 << 32

    def place(batches):
        for part in batches:
            leaves = [[] for _ in range(len(part))]
            lengths = part["vector"].map(len).to_numpy()
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                x = _unit(part["vector"].iloc[at])
                # A length of vector that the sample lacks has a single leaf.
                for t, tree in enumerate(forest.get(int(size), [])):
                    for row, found in zip(at, tree.leaves(x)):
                        leaves[row] += [t * span + leaf for leaf in found]
            part["leaves"] = [found or [0] for found in leaves]
            yield part

    columns = "node bigint, copies bigint, label string, vector array<double>"
    placed = saved(classes.select("node", "copies", "label", "vector").mapInPandas(place, f"{columns}, leaves array<bigint>"), "leaves")
    each = placed.select("node", "label", F.size("vector").alias("size"), F.explode("leaves").alias("leaf"))
    cut = each.groupBy("label", "size", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    spread = placed.withColumn("size", F.size("vector")).withColumn("leaf", F.explode("leaves")).join(cut, ["label", "size", "leaf"])
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("blocks")).cast("int")
    met = spread.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def task(keys: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, _, leaf, i, j = keys
        if i == j:
            return compare(part, None, leaf, cosine)
        left, right = part[part["own"] == i].reset_index(drop=True), part[part["own"] == j].reset_index(drop=True)
        return compare(left, right, leaf, cosine) if len(left) and len(right) else pd.DataFrame({"node": [], "links": [], "root": []})

    found = saved(
        met.select("label", "size", "leaf", "i", "j", "own", "node", "copies", "vector", "leaves")
        .groupBy("label", "size", "leaf", "i", "j").applyInPandas(task, "node bigint, links bigint, root bigint"),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found, "node", "root")
    result = classes.select("h1", "h2", "node", "copies").join(counts, "node", "left").join(joined, "node", "left").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    members = marked.select("id", "h1", "h2").join(result, ["h1", "h2"])
    alone = rows.join(members.select(F.col("id").alias("placed")), F.col("id") == F.col("placed"), "left_anti").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return members.select("id", "n_links", "component").unionByName(alone).select(
        F.col("id").alias(key), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
