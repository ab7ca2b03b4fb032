"""Fill-in-the-middle samples, nearest vectors and the prefix trie against plain versions of each."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from scoreledger.llm import neighbours, prefix_trie, queries
from scoreledger.llm.fill_middle import fill_in_middle, restore

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


def plain_sample(key, text, unit):
    """The same sample made with a regular expression: n, form, output and the sizes of prefix and middle."""
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", text, None, None
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if d % 100 < 80 else "psm"
    return len(units), form, f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_middles_are_cut_where_a_plain_version_cuts_them(spark):
    draw = random.Random(3)
    texts = ["", None, " ", "\n\n", "a", " a", "a ", "<P>", "x <M> y", "a b  c", "é ü\t\x0bß \U0001f600\n", "word " * 300_000, "长" * 5000]
    texts += ["".join(draw.choices("ab é\U0001f600\n\t<P>", k=draw.randrange(60))) for _ in range(600)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(5, " a", "", ""), (None, "no id here", "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string, form string")
    for unit in UNITS:
        made = fill_in_middle(docs, unit=unit).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
        assert len(made) == len(rows)
        by_id = {key: text for key, text, _, _ in rows}
        for r in made:
            assert (r["n"], r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == plain_sample(r["doc_id"], by_id[r["doc_id"]], unit)
            assert r["restored"] == (by_id[r["doc_id"]] or "")
    assert {r["form"] for r in made} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def exact_neighbours(rows, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows])
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def test_neighbours_are_found(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(9000, 24)) * draw.uniform(0.5, 2, size=(9000, 1))
    x[3000:6000] = x[3000]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(20_000, None), (20_020, [0.0] * 24), (20_040, [float("nan")] * 24), (20_060, [None] * 24), (None, [1.0] * 24), (20_080, [])]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("clash"))
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    expected = exact_neighbours(rows, 20)
    assert found.keys() == expected.keys()
    hits = 0
    for query, near in found.items():
        assert [r for r, _, _ in near] == list(range(1, 21))
        assert [(-s, v) for _, v, s in near] == sorted((-s, v) for _, v, s in near)
        assert all(abs(s - x[v] @ x[query]) < 1e-9 for _, v, s in near)
        hits += len({v for _, v, _ in near} & {v for v, _ in expected[query]})
    assert hits / (20 * len(expected)) >= 0.95
    assert [v for _, v, _ in found[3000]] == [v for v, _ in expected[3000]]


def test_many_candidates_are_compared_in_whole_blocks(monkeypatch):
    """Random vectors, most of which can't be given up after the first columns."""
    draw = np.random.default_rng(4)
    queries, vectors = draw.normal(size=(256, 64)), draw.normal(size=(4096, 64))
    rotation, floor = np.linalg.qr(draw.normal(size=(64, 64)))[0], neighbours.floor_scores(queries, vectors, 21)
    tracemalloc.start()
    found = neighbours.scan(queries, floor, vectors, rotation, 21)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Columns copied for each single pair would take 16 numbers of 8 bytes, twice.
    assert peak < 256 * 4096 * 8 * 12
    for few in (0, 1):
        monkeypatch.setattr(neighbours, "FEW", few)
        assert all(np.array_equal(x, y) for x, y in zip(found, neighbours.scan(queries, floor, vectors, rotation, 21), strict=True))


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-1.0, 1.0]), (2, [-1.0, 1.0]), (20, [3.0])], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def plain_trie(convs):
    """All nodes of the trie by brute force, from {conversation: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in below if p}
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(path))
        out.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out)


def trie_of(spark, rows, silent=()):
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id bigint")
    return sorted(tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.turn_keys(turns), ids).collect())


def test_trie_equals_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    convs = {c: [(draw.choice(["user", ""]), draw.choice(["", "hi", "how are you", "ok then "])) for _ in range(draw.choice([1, 2, 3, 5, 9]))] for c in range(150)}
    convs |= {1000 + c: convs[c] for c in range(0, 150, 3)} | {2000: [("user", f"turn {i}") for i in range(37)], 3000: [], 3001: []}
    rows = [(c, i or None, r or None, t or None) for c, turns in convs.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "of no conversation")]
    draw.shuffle(rows)
    assert trie_of(spark, rows, [3000, 3001]) == plain_trie(convs)
    # Conversations of many pieces, and turn numbers in many ranges.
    monkeypatch.setattr(prefix_trie, "PIECE", 2)
    monkeypatch.setattr(prefix_trie, "RANGE", 3)
    assert trie_of(spark, rows, [3000, 3001]) == plain_trie(convs)


def test_trie_of_nothing_and_of_silent_conversations(spark):
    assert trie_of(spark, []) == []
    assert trie_of(spark, [], [4, 7]) == plain_trie({4: [], 7: []})


def test_reports_cover_whole_tables(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, folder, "documents").collect()}
    middles = queries.cut_middles(spark, folder).collect()
    assert len(middles) == queries.table(spark, folder, "documents").count()
    assert all(r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest() for r in middles)
    near = queries.find_neighbours(spark, folder).groupBy("query_id").count().collect()
    assert near and {r["count"] for r in near} == {20}
