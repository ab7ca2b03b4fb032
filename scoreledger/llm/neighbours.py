"""Nearest vectors by inner product, found with an adaptive scan over dimensions.

Vectors are dealt into lists around centroids. A query is compared with the lists whose centroids are nearest to it,
column block by column block: vectors are rotated at random, so the dimensions seen so far tell how the rest is likely
to add up. A candidate that is unlikely to reach the query's best scores is given up early. What survives is scored
exactly, on the original vectors.

Centroids, and how many lists a query has to visit, are fitted on a bounded sample; every vector is in the index. Lists
are read in blocks of bounded size, so one that holds most vectors spreads over many tasks. Equal vectors are indexed and
searched for once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

# Vectors that the index is fitted on, and the aimed size and largest number of its lists.
SAMPLE = 16_384
LIST = 4_096
MOST_LISTS = 512
# Vectors of a list, and queries, that meet in one task.
BLOCK = 8_192
QUERIES = 16_384
# Rotated dimensions looked at between two tests.
COLUMNS = 16
# Share of candidates left from which on they are looked at one by one. Until then, a product of whole blocks is cheaper.
FEW = 1 / 16
# A candidate is given up if its part of a sufficient score is this many standard deviations below what is expected.
DEVIATIONS = 2.5
# Share of the nearest vectors that the visited lists should hold.
RECALL = 0.97
LOWEST = -1e300


@dataclass
class Index:
    """Fitted on a sample of vectors of one length: rotation, centroids and lists to visit per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    visits: int
    sample: np.ndarray


def fit(sample: np.ndarray, lists: int, k: int, seed: int = 7) -> Index:
    """Centroids by a few rounds of k-means, and the visits that find ``k`` neighbours of sampled vectors.

    Neighbours within the sample are farther away than those in the whole table, and farther ones are spread over more
    lists, so the number of visits errs towards too many.
    """
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1], sample.shape[1])))[0]
    centroids = sample[random.permutation(len(sample))[:lists]]
    for _ in range(10):
        nearest = nearest_list(sample, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    nearest = nearest_list(sample, centroids)
    asked = sample[:256]
    best = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, : k + 1]
    order = np.argsort(-(asked @ centroids.T), axis=1, kind="stable")
    needed = np.sort(np.argsort(order, axis=1)[np.arange(len(asked))[:, None], nearest[best]].ravel())
    return Index(rotation, centroids, int(needed[int(RECALL * (len(needed) - 1))]) + 1, sample)


def nearest_list(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def floor_scores(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that k of the indexed vectors are known to reach, per query."""
    if len(sample) < k:
        return np.full(len(queries), LOWEST)
    return np.concatenate([np.partition(q @ sample.T, len(sample) - k, axis=1)[:, len(sample) - k] for q in np.array_split(queries, len(queries) // 256 + 1)])


def scan(queries: np.ndarray, floor: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Rows of queries, rows of vectors and exact scores of all pairs that survive the tests.

    The ``k`` candidates that look best after the first columns always do, so a query is never short of results.
    """
    q, x = queries @ rotation, vectors @ rotation
    size = q.shape[1]
    length_q, length_x = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    share = (q**2).cumsum(axis=1) / length_q[:, None] ** 2
    partial = q[:, :COLUMNS] @ x[:, :COLUMNS].T
    hopeful = np.argpartition(-partial, min(k, len(x)) - 1, axis=1)[:, :k]
    if len(x) >= k:
        # Scored in full, they may raise what the others have to reach.
        floor = np.maximum(floor, np.einsum("qd,qkd->qk", queries, vectors[hopeful]).min(axis=1))
    floor = floor - 1e-9 * length_q * length_x.max()

    def least(row, column, seen):
        """What the first columns add up to, if the whole score is to reach the floor, but for rare exceptions."""
        done = share[row, seen - 1]
        spread = np.sqrt(np.maximum(done * (1 - done), 0) / max(size - 1, 1))
        return floor[row] * done - DEVIATIONS * length_q[row] * spread * length_x[column]

    seen = min(COLUMNS, size)
    every = np.arange(len(q))[:, None], np.arange(len(x))[None, :]
    alive = partial >= least(*every, seen)
    while seen < size and np.count_nonzero(alive) > FEW * alive.size:
        to = min(seen + COLUMNS, size)
        partial += q[:, seen:to] @ x[:, seen:to].T
        alive &= partial >= least(*every, to)
        seen = to
    a, b = np.nonzero(alive)
    partial = partial[a, b]
    while seen < size:
        to = min(seen + COLUMNS, size)
        partial = partial + np.einsum("ij,ij->i", q[a, seen:to], x[b, seen:to])
        alive = partial >= least(a, b, to)
        a, b, partial, seen = a[alive], b[alive], partial[alive], to
    pairs = np.unique(np.concatenate([a * len(x) + b, (np.arange(len(q))[:, None] * len(x) + hopeful).ravel()]))
    a, b = pairs // len(x), pairs % len(x)
    return a, b, np.einsum("ij,ij->i", queries[a], vectors[b])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per query and neighbour: query_id, rank (from 1), vec_id and score, the inner product.

    ``queries`` are rows of ``vectors``, which are not their own neighbours. Equal scores are ranked by smaller key. Each
    query has ``k`` neighbours, or all other vectors of its length if there are fewer. Vectors that are null, empty, zero
    or hold null or non-finite components take no part, nor do rows without a key. Repeated rows count as one.
    """
    limit = float(np.sqrt(np.finfo(np.float64).max) / 1e9)

    def usable(table):
        rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
        fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= limit)) & F.exists("vector", lambda v: v != 0)
        # Adding zero makes minus zero equal to zero.
        return rows.where(F.coalesce(fine, F.lit(False))).select("id", F.transform("vector", lambda v: v + F.lit(0.0)).alias("vector")).withColumn(
            "h1", F.xxhash64(F.lit(1), "vector")).withColumn("h2", F.xxhash64(F.lit(2), "vector"))

    # Of equal vectors, only the first k + 1 keys can be among a query's neighbours.
    ids = usable(vectors).select("h1", "h2", "id").distinct()
    placed = ids.withColumn("copy", F.row_number().over(Window.partitionBy("h1", "h2").orderBy("id"))).where(F.col("copy") <= k + 1)
    members = saved(placed, "copies")
    index = saved(usable(vectors).groupBy("h1", "h2").agg(F.min("id").alias("node"), F.any_value("vector").alias("vector")), "vectors")
    asked = saved(usable(queries).groupBy("h1", "h2").agg(F.any_value("vector").alias("vector"), F.min("id").alias("query")), "queries")

    total = index.count()
    drawn = [np.asarray(r["vector"], np.float64) for r in index.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").collect()]
    fitted = {}
    for size in {len(v) for v in drawn}:
        same = np.stack([v for v in drawn if len(v) == size])
        fitted[size] = fit(same, min(MOST_LISTS, -(-total // LIST), len(same)), k)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["size"] = batch["vector"].map(len).astype("int64")
            batch["list"] = 0
            for size, part in batch.groupby("size"):
                if size in fitted:
                    batch.loc[part.index, "list"] = nearest_list(_matrix(part["vector"]), fitted[size].centroids)
            yield batch[["size", "list", "node", "vector"]]

    dealt = saved(index.select("node", "vector").mapInPandas(deal, "size bigint, list bigint, node bigint, vector array<double>"), "lists")
    held = {(r["size"], r["list"]): r["n"] for r in dealt.groupBy("size", "list").agg(F.count(F.lit(1)).alias("n")).collect()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The lists that each query visits: those with the nearest centroids, and on until they hold k others."""
        for batch in batches:
            sizes = batch["vector"].map(len).astype("int64")
            lists, floors = [None] * len(batch), np.full(len(batch), LOWEST)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size not in fitted:
                    for row in at:
                        lists[row] = [0]
                    continue
                model, x = fitted[size], _matrix(batch["vector"].iloc[at])
                order = np.argsort(-(x @ model.centroids.T), axis=1, kind="stable")
                filled = np.array([held.get((size, i), 0) for i in range(len(model.centroids))])[order].cumsum(axis=1)
                floors[at] = floor_scores(x, model.sample, k + 1)
                for row, near, full in zip(at, order, filled):
                    lists[row] = near[: max(model.visits, int(np.searchsorted(full, k + 1)) + 1)].tolist()
            yield pd.DataFrame({"size": sizes, "query": batch["query"], "vector": batch["vector"], "floor": floors, "lists": lists})

    visits = asked.select("query", "vector").mapInPandas(visit, "size bigint, query bigint, vector array<double>, floor double, lists array<bigint>")
    blocks = F.create_map(*[F.lit(v) for (size, at), n in held.items() for v in (f"{size} {at}", -(-n // BLOCK))]) if held else F.lit(None).cast("map<string, int>")
    many = F.coalesce(F.try_element_at(blocks, F.concat_ws(" ", "size", "list")), F.lit(1))
    parts = max(1, -(-asked.count() // QUERIES))
    part = F.pmod(F.xxhash64("query"), F.lit(parts))
    left = visits.withColumn("list", F.explode("lists")).withColumn("block", F.explode(F.sequence(F.lit(0), many - 1))).select("size", "list", "block", part.alias("part"), "query", "floor", "vector")
    right = dealt.withColumn("block", F.pmod(F.xxhash64("node"), many).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        "size", "list", "block", F.col("part").cast("bigint"), "node", "vector")
    meet = ["size", "list", "block", "part"]

    def search(asking: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or candidates.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        model = fitted.get(int(asking["size"].iloc[0]))
        q, x = _matrix(asking["vector"]), _matrix(candidates["vector"])
        rotation = model.rotation if model else np.eye(q.shape[1])
        nodes, out = candidates["node"].to_numpy(), []
        for at in range(0, len(q), 256):
            a, b, score = scan(q[at : at + 256], asking["floor"].to_numpy()[at : at + 256], x, rotation, k + 1)
            order = np.lexsort((nodes[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            first = np.searchsorted(a, a) + k + 1 > np.arange(len(a))
            out.append(pd.DataFrame({"query": asking["query"].to_numpy()[at + a[first]], "node": nodes[b[first]], "score": score[first]}))
        return pd.concat(out)

    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInPandas(search, "query bigint, node bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = saved(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place"), "neighbours")

    # Back from distinct vectors to keys: every query with its vector, and every neighbour with its copies.
    same = index.select("h1", "h2", "node").join(members.select("h1", "h2", "id"), ["h1", "h2"]).select("node", "id")
    near = found.join(same, "node").select("query", "score", F.col("id").alias("neighbour"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "neighbour")
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "neighbour", "score"))).alias("near"))
    askers = usable(queries).select("h1", "h2", "id").distinct().join(asked.select("h1", "h2", "query"), ["h1", "h2"]).select("id", "query")
    own = askers.join(lists, "query").select("id", F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k).alias("near"))
    return own.select(F.col("id").alias("query_id"), F.posexplode("near").alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("n.neighbour").alias("vec_id"), F.col("n.score").alias("score")
    )
