"""Approximate jobs within their stated error against exact answers."""

import math
import os

import pyarrow.parquet as pq
import pytest
from oracle_support import duckdb_rows

from spendlake.plans import sketches
from spendlake.plans import sqltext as sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_suppliers_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_rows(
            path,
            f"SELECT numeroDeputadoID, ano, count(DISTINCT {sql.supplier_key('cnpjCPF')}) FROM claim_records "
            f"WHERE {sql.NON_SENTINEL} AND cnpjCPF IS NOT NULL GROUP BY ALL",
        )
    }
    got = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_suppliers(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n and (n < 1 or got[k] >= 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = duckdb_rows(
        path,
        f"SELECT {sql.category('descricao')}, valorDocumento FROM claim_records "
        f"WHERE {sql.NON_SENTINEL} AND valorDocumento IS NOT NULL",
    )
    values = {}
    for cat, v in rows:
        values.setdefault(cat, []).append(v)
    got = {r.category: r for r in sketches.approx_amount_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[cat][name]
            target = math.ceil(q * n)
            lo = vs.index(value) + 1
            hi = n - vs[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_complete_and_close(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(path, "claim_records.parquet"), columns=["cnpjCPF"]).column("cnpjCPF").to_pylist()
    lines = [t for t in table if t is not None]
    n = len(lines)
    counts = {}
    for t in lines:
        key = ("F" + t[0:3] + t[4:7] + t[8:11]) if t[14:15] == " " else ("J0" + t[0:3] + t[4:7] + t[8:10])
        counts[key] = counts.get(key, 0) + 1
    got = {r.supplier_id: r.lines_approx for r in sketches.heavy_hitter_suppliers(spark, path).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_sample_is_real_and_binomially_sized(spark, data_root, folder):
    from spendlake.functions.text import category
    from spendlake.operators.star import not_sentinel
    from spendlake.sources.folder import load

    path = os.path.join(data_root, folder)
    lines = not_sentinel(load(spark, path, "claim_records")).select(
        "idDocumento", "numeroDeputadoID", category("descricao").alias("category"), "valorDocumento", "source_file", "loaded_at"
    )
    sample = sketches.audit_sample(spark, path)
    assert sample.columns == lines.columns
    keys = [sample[c].eqNullSafe(lines[c]) for c in lines.columns]
    assert sample.join(lines.distinct(), keys, "left_anti").count() == 0
    sizes = {r[0]: r[1] for r in lines.groupBy("category").count().collect()}
    picked = {r[0]: r[1] for r in sample.groupBy("category").count().collect()}
    for cat, n in sizes.items():
        p = min(1.0, 5 / n) if n < 500 else 0.01
        assert abs(picked.get(cat, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9
    assert sample.count() == sketches.audit_sample(spark, path).count()
