"""Band join, graph jobs and samples against brute-force answers on small
made-up inputs."""

import datetime as dt
import random

import numpy as np

from spendlake.operators.graph import bipartite_components, bipartite_pagerank
from spendlake.operators.pairs import near_pairs
from spendlake.plans.sketches import stratified_sample


def test_near_pairs_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = [
        (rng.randint(1, 3), rng.choice("AB"), rng.choice([10, 20]), rng.randint(1, 60), base + dt.timedelta(hours=rng.randint(0, 400)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "deputy long, supplier string, amount int, rid long, t timestamp_ntz")
    got = sorted(tuple(r) for r in near_pairs(df, ["deputy", "supplier", "amount"], "rid", "t", 72).collect())
    want = sorted(
        (a[0], a[1], a[2], a[3], b[3], abs((a[4] - b[4]).total_seconds()) / 3600)
        for a in rows
        for b in rows
        if a[:3] == b[:3] and a[3] < b[3] and abs((a[4] - b[4]).total_seconds()) <= 72 * 3600
    )
    assert got == want


def _union_find_components(edges, nodes):
    parent = {("L", n): ("L", n) for n in nodes}
    for left, right in edges:
        parent.setdefault(("R", right), ("R", right))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    groups = {}
    for n in nodes:
        groups.setdefault(find(("L", n)), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = sorted({(rng.randint(1, 40), f"s{rng.randint(1, 30)}") for _ in range(45)})
    nodes = list(range(1, 46))
    e = spark.createDataFrame(edges, "deputy long, supplier string")
    n = spark.createDataFrame([(x,) for x in nodes], "deputy long")
    labels, _ = bipartite_components(e, n, "deputy", "supplier")
    assert {r[0]: r[1] for r in labels.collect()} == _union_find_components(edges, nodes)


def test_pagerank_matches_dense_solution(spark):
    rng = random.Random(9)
    edges = {}
    for _ in range(60):
        edges[(rng.randint(1, 12), f"s{rng.randint(1, 9)}")] = rng.randint(1, 100) * 1.0
    lefts = sorted({a for a, _ in edges})
    rights = sorted({b for _, b in edges})
    idx = {("L", a): i for i, a in enumerate(lefts)} | {("R", b): len(lefts) + i for i, b in enumerate(rights)}
    n = len(idx)
    w = np.zeros((n, n))
    for (a, b), x in edges.items():
        w[idx[("L", a)], idx[("R", b)]] += x
        w[idx[("R", b)], idx[("L", a)]] += x
    p = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    df = spark.createDataFrame([(a, b, x) for (a, b), x in edges.items()], "deputy long, supplier string, w double")
    left, right = bipartite_pagerank(df, "deputy", "supplier", "w")
    got = {("L", int(r[0])): r[1] for r in left.collect()} | {("R", r[0]): r[1] for r in right.collect()}
    assert max(abs(got[k] - exact[i]) for k, i in idx.items()) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_stratified_sample_rates(spark):
    big = [("BIG", i) for i in range(20000)]
    small = [("SMALL", i) for i in range(100)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(big + small, "category string, n int")
    picked = stratified_sample(df, "category", seed=1)
    counts = {r[0]: r[1] for r in picked.groupBy("category").count().collect()}
    assert abs(counts["BIG"] - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5
    assert abs(counts.get("SMALL", 0) - 5) <= 4 * (100 * 0.05 * 0.95) ** 0.5
    assert counts.get(None, 0) == 3
    again = {r[0]: r[1] for r in stratified_sample(df, "category", seed=1).groupBy("category").count().collect()}
    assert again == counts
