"""Graph jobs on the staged tables against independent answers: union-find
for the components and a dense linear solve for PageRank."""

import os

import numpy as np
from oracle_support import duckdb_rows

from spendlake.operators import graph
from spendlake.plans import graphs, lake_jobs


def test_components_match_union_find(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    fact = lake_jobs.EXPENSE_FACT_SQL
    deputies = [r[0] for r in duckdb_rows(path, f"SELECT DISTINCT deputy_id FROM ({fact}) WHERE deputy_id IS NOT NULL")]
    edges = duckdb_rows(
        path,
        f"""WITH p AS (SELECT DISTINCT deputy_id, supplier_id FROM ({fact}) WHERE deputy_id IS NOT NULL AND supplier_id IS NOT NULL)
            SELECT deputy_id, supplier_id FROM p WHERE supplier_id IN
              (SELECT supplier_id FROM p GROUP BY supplier_id HAVING count(*) <= {graphs.HUB_DEPUTIES})""",
    )
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in deputies:
        find(("D", d))
    for d, s in edges:
        a, b = find(("D", d)), find(("S", s))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        deps = [m[1] for m in members if m[0] == "D"]
        sups = [m for m in members if m[0] == "S"]
        for d in deps:
            want[d] = (min(deps), len(deps), len(sups))
    got = {r.deputy_id: (r.component, r.component_deputies, r.component_suppliers) for r in graphs.supplier_deputy_components(spark, path).collect()}
    assert got == want


def test_pagerank_matches_dense_solve(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    weights = duckdb_rows(
        path,
        f"""SELECT deputy_id, supplier_id, sum(net_amount) FILTER (WHERE net_amount > 0) AS w
            FROM ({lake_jobs.EXPENSE_FACT_SQL}) WHERE deputy_id IS NOT NULL AND supplier_id IS NOT NULL
            GROUP BY ALL HAVING sum(net_amount) FILTER (WHERE net_amount > 0) > 0""",
    )
    nodes = sorted({("deputy", str(d)) for d, _, _ in weights} | {("supplier", s) for _, s, _ in weights})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for d, s, w in weights:
        a, b = idx[("deputy", str(d))], idx[("supplier", s)]
        m[a, b] += float(w)
        m[b, a] += float(w)
    p = m / m.sum(axis=1, keepdims=True)
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {(r.node_type, r.node_id): r.score for r in graphs.supplier_pagerank(spark, path).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - exact[i]) for k, i in idx.items()) < 1e-9


def test_pagerank_walks_the_edges_few_times(spark, data_root, monkeypatch):
    joins, store = [], graph._checkpoint

    def counting(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner"))
        return store(df)

    monkeypatch.setattr(graph, "_checkpoint", counting)
    graphs.supplier_pagerank(spark, os.path.join(data_root, "sf0.001"))
    assert sum(joins) < 110
