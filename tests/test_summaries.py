"""Spans of years from stored summaries, against exact answers."""

import math
import os
from collections import defaultdict

import pytest
from oracle_support import duckdb_rows

from spendlake.plans import sqltext as sql
from spendlake.plans import summaries
from spendlake.sources.storage import read_table, versions

LINES = f"SELECT {sql.category('descricao')}, ano, {sql.supplier_key('cnpjCPF')}, valorDocumento FROM claim_records WHERE {sql.NON_SENTINEL}"


def _check(found, lines):
    years = sorted({year for _, year, _, _ in lines})
    spans = defaultdict(list)
    for category, year, supplier, amount in lines:
        for first in years:
            for last in years:
                if first <= year <= last:
                    spans[category, first, last].append((supplier, amount))
    assert len(found) == len(spans) and {tuple(r)[:3] for r in found} == set(spans)
    for r in found:
        rows = spans[tuple(r)[:3]]
        exact = len(rows) <= 1000
        suppliers = len({s for s, _ in rows if s is not None})
        amounts = sorted(a for _, a in rows)
        assert r.lines == len(rows)
        assert abs(r.suppliers_approx - suppliers) <= (0 if exact else 0.05 * suppliers)
        for percent in (50, 90, 99):
            value, target = r[f"p{percent}"], math.ceil(percent * len(rows) / 100)
            low, high = amounts.index(value) + 1, len(rows) - amounts[::-1].index(value)
            slack = 0 if exact else 0.01 * len(rows)
            assert low - slack <= target <= high + slack


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_spans_are_within_the_stated_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _check(summaries.year_span_summary(spark, path).collect(), duckdb_rows(path, LINES))


def test_a_reloaded_year_leaves_the_other_summaries(spark, workdir):
    schema = "idDocumento bigint, ano int, descricao string, cnpjCPF string, valorDocumento double"
    rows = [(i + 1, 2015 + i % 3, "FUEL" if i % 2 else None, f"{i % 7:03}.111.111/0001-1", float(i)) for i in range(60)]
    lines = spark.createDataFrame(rows, schema)
    summaries.store_year_summaries(spark, lines, workdir)
    more = lines.union(spark.createDataFrame([(99, 2016, "FUEL", None, 5000.0), (98, 2018, "FUEL", None, 1.0)], schema))
    summaries.store_year_summaries(spark, more, workdir, [2016, 2018])
    before, after = versions(spark, summaries.YEAR_SUMMARIES, workdir).values()
    assert {f.split("/")[1] for f in after if f.startswith(before[0])} == {"year=2015", "year=2017"}
    found = summaries.span_summary(read_table(spark, summaries.YEAR_SUMMARIES, workdir)).collect()
    key = {(r.category, r.first_year, r.last_year): r for r in found}
    assert key["FUEL", 2016, 2016].lines == 11 and key["FUEL", 2016, 2016].p99 == 5000.0
    assert key["FUEL", 2018, 2018].suppliers_approx == 0 and (None, 2018, 2018) not in key
