"""Euclidean k-means as DataFrame aggregations.

Assignment is one projection of built-in expressions with the centres inlined as literals, so it stays
in whole-stage code generation. A Lloyd round is one aggregation per cluster; only k x d numbers come
back to the driver each round. Rows are written to the work folder once and read in every round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .features import all_finite


def _sq_distance(cols: list[str], centre: list[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(cols: list[str], centres: list[list[float]]) -> Column:
    """struct(distance, cluster) of the nearest centre (clusters numbered from 1, ties to the lower
    number); NULL when a feature is NULL, NaN or infinite."""
    cands = [F.struct(_sq_distance(cols, c).alias("distance"), F.lit(i + 1).alias("cluster")) for i, c in enumerate(centres)]
    return F.when(all_finite(cols), F.array_min(F.array(*cands)))


def kmeans_assign(df: DataFrame, cols: list[str], centres: list[list[float]], keep: list[str]) -> DataFrame:
    best = nearest(cols, centres)
    return df.select(*keep, best["cluster"].cast("int").alias("cluster"), best["distance"].alias("distance"))


def _round_stats(rows: DataFrame, cols: list[str], centres, previous):
    """Per cluster of the assignment to ``centres``: size and coordinate sums; plus changed rows.

    One global aggregation of k x (d + 1) conditional sums: each task emits one partial row, so a
    round costs one pass over the cached rows and no keyed shuffle.
    """
    k = len(centres)
    cur = nearest(cols, centres)["cluster"]
    staged = rows.select(
        cur.alias("_k"),
        (F.lit(0) if previous is None else (cur != nearest(cols, previous)["cluster"]).cast("int")).alias("_ch"),
        *[F.col(c) for c in cols],
    )
    aggs = [F.sum("_ch").alias("ch")]
    for i in range(1, k + 1):
        hit = F.col("_k") == i
        aggs.append(F.count_if(hit).alias(f"n_{i}"))
        aggs += [F.sum(F.when(hit, F.col(c))).alias(f"s_{i}_{j}") for j, c in enumerate(cols)]
    r = staged.agg(*aggs).collect()[0]
    changed = int(r["ch"] or 0)
    return [
        {"k": i, "n": int(r[f"n_{i}"]), "ch": changed if i == 1 else 0,
         **{c: r[f"s_{i}_{j}"] for j, c in enumerate(cols)}}
        for i in range(1, k + 1)
    ]


def lloyd(rows: DataFrame, cols: list[str], start: list[list[float]], max_assignments: int | None = None):
    """Lloyd's rounds from ``start`` until no assignment changes, or for ``max_assignments`` at most.

    Returns (centres used by the last assignment, number of assignments). An empty cluster keeps its
    centre. Rounding can let rows that lie between two centres change sides for ever; such a run ends when
    centres come back that it had before.
    """
    centres = [list(map(float, c)) for c in start]
    previous = None
    assignments = 0
    had = set()
    while True:
        stats = _round_stats(rows, cols, centres, previous)
        assignments += 1
        changed = sum(int(r["ch"] or 0) for r in stats)
        again = tuple(map(tuple, centres)) in had
        if (previous is not None and changed == 0) or again or assignments == max_assignments:
            return centres, assignments
        had.add(tuple(map(tuple, centres)))
        moved = [list(c) for c in centres]
        for r in stats:
            k = r["k"]
            if k is not None and r["n"]:
                moved[k - 1] = [r[c] / r["n"] for c in cols]
        previous, centres = centres, moved


def _usable(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    return stored(df.select(key, *cols).filter(all_finite(cols)), "cluster-rows")


def kmeans_refit(df: DataFrame, cols: list[str], centres: list[list[float]], key: str = "obs_id",
                 max_assignments: int = 10):
    """Re-cluster rows from stored centres; returns (rows with cluster, final centres, assignments)."""
    rows = _usable(df, cols, key)
    final, n = lloyd(rows, cols, centres, max_assignments)
    out = rows.select(key, *cols, nearest(cols, final)["cluster"].cast("int").alias("cluster"))
    return out, final, n


# Passes over the rows that draw candidates for the first centres, and candidates per centre in each.
SEED_PASSES = 3
OVERSAMPLING = 4


def _to_nearest(cols: list[str], centres: list[list[float]]) -> Column:
    """struct(distance, place) of the nearest of any number of centres, which stay one literal."""
    apart = lambda c: sum(((F.col(x) - c[j]) * (F.col(x) - c[j]) for j, x in enumerate(cols)), F.lit(0.0))
    return F.array_min(F.transform(F.lit(centres), lambda c, i: F.struct(apart(c).alias("distance"), i.alias("place"))))


def seed_centres(rows: DataFrame, cols: list[str], k: int, key: str, seed: int = 42) -> list[list[float]]:
    """First centres by parallel seeding, in a number of passes that doesn't grow with ``k``.

    Each pass draws a few rows per centre, with a chance that grows with their squared distance from those drawn before:
    the smallest -ln(u) / distance, with u a hash of the seed, the pass and the key. One more pass counts the rows
    nearest to each candidate. The candidates, a few dozen numbers per centre, are then clustered by themselves.
    """
    drawn: list[list[float]] = []
    for i in range(SEED_PASSES):
        h = F.xxhash64(F.lit(seed), F.lit(i), F.col(key))
        u = (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))
        apart = _to_nearest(cols, drawn)["distance"] if drawn else F.lit(1.0)
        raced = rows.select(*cols, apart.alias("_apart"), u.alias("_u")).where("_apart > 0").select(*cols, (-F.log("_u") / F.col("_apart")).alias("_race"))
        picked = raced.orderBy("_race").limit(OVERSAMPLING * k).collect()
        drawn += [list(p) for p in dict.fromkeys(tuple(float(r[c]) for c in cols) for r in picked) if list(p) not in drawn]
    if len(drawn) < k:
        # Repeated rows can fill a pass; distinct ones are drawn by hash instead.
        return hash_centres(rows, cols, k, key, seed)
    counts = rows.groupBy(_to_nearest(cols, drawn)["place"].alias("place")).count().collect()
    weights = np.zeros(len(drawn))
    weights[[r["place"] for r in counts]] = [r["count"] for r in counts]
    return _cluster_candidates(np.array(drawn), weights, k, seed)


def _cluster_candidates(x: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """The best of ten draws of k of the weighted candidates."""
    random, best = np.random.default_rng(seed), (np.inf, None)
    apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for _ in range(10):
        chosen = [int(random.choice(len(x), p=weights / weights.sum()))]
        while len(chosen) < k:
            chance = weights * apart[chosen].min(axis=0)
            chance = np.where(np.isin(np.arange(len(x)), chosen), 0, chance if chance.sum() > 0 else 1.0)
            chosen.append(int(random.choice(len(x), p=chance / chance.sum())))
        best = min(best, (float((weights * apart[chosen].min(axis=0)).sum()), chosen), key=lambda b: b[0])
    return x[best[1]].tolist()


def hash_centres(rows: DataFrame, cols: list[str], k: int, key: str, seed: int = 42) -> list[list[float]]:
    """k distinct points with the smallest seeded hash of their key (a distributed top-k, not a sort)."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    points = rows.select(*cols, h.alias("_h")).groupBy(*cols).agg(F.min("_h").alias("_h"))
    picked = points.orderBy("_h").limit(k).collect()
    if len(picked) < k:
        raise ValueError(f"fewer than {k} distinct rows to seed {k} clusters")
    return [[float(r[c]) for c in cols] for r in picked]


def kmeans_fit(df: DataFrame, cols: list[str], k: int = 3, key: str = "obs_id", seed: int = 42,
               init: str = "k-means++"):
    """Fit k clusters: seeded parallel k-means++ (or ``init='hash'``: k distinct rows by seeded hash), then Lloyd rounds
    until no row changes its cluster.

    Returns (centres, assignments, the rows fitted). Each centre is the mean of the rows nearest to it.
    """
    rows = _usable(df, cols, key)
    if init == "hash":
        start = hash_centres(df.filter(all_finite(cols)), cols, k, key, seed)
    else:
        start = seed_centres(rows, cols, k, key, seed)
    centres, n = lloyd(rows, cols, start)
    return centres, n, rows


def cluster_table(rows: DataFrame, cols: list[str], centres: list[list[float]]) -> DataFrame:
    """cluster, size and centre (the mean of the rows nearest to each centre)."""
    spark = rows.sparkSession
    best = nearest(cols, centres)["cluster"].cast("int")
    stats = rows.select(best.alias("cluster"), *cols).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in cols]
    )
    numbers = spark.createDataFrame([(i + 1, [float(x) for x in c]) for i, c in enumerate(centres)],
                                    "cluster INT, start ARRAY<DOUBLE>")
    joined = numbers.join(stats, "cluster", "left")
    mean = F.array(*[F.col(c) for c in cols])
    return joined.select(
        "cluster",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.when(F.col("size").isNull(), F.col("start")).otherwise(mean).alias("centre"),
    )


def kmeans_metrics(rows: DataFrame, cols: list[str], centres: list[list[float]]) -> DataFrame:
    """Per stored cluster: size and within-cluster sum of squares; with total, total-about-mean and between."""
    spark = rows.sparkSession
    best = nearest(cols, centres)
    scored = rows.filter(all_finite(cols)).select(best["cluster"].alias("cluster"), best["distance"].alias("d"), *cols)
    per = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("d").alias("withinss"))
    numbers = spark.createDataFrame([(i + 1,) for i in range(len(centres))], "cluster INT")
    totss = sum((F.coalesce(F.var_pop(c) * F.count(c), F.lit(0.0)) for c in cols[1:]),
                F.coalesce(F.var_pop(cols[0]) * F.count(cols[0]), F.lit(0.0)))
    tot_within = scored.select(F.coalesce(F.sum("d"), F.lit(0.0))).scalar()
    tot_ss = scored.select(totss).scalar()
    return numbers.join(per, "cluster", "left").select(
        F.col("cluster").cast("int"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("withinss", F.lit(0.0)).alias("withinss"),
        tot_within.alias("tot_withinss"),
        tot_ss.alias("totss"),
        (tot_ss - tot_within).alias("betweenss"),
    )
