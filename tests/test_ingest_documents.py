"""Document ingest against a brute-force reading of the same bodies with
Python's json module, over the staged delivery tables."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from spendlake.operators import ingest
from spendlake.schemas import CLAIM_FIELDS, CLAIM_INT_FIELDS, CLAIM_LONG_FIELDS, CLAIM_MONEY_FIELDS
from spendlake.sources.folder import load

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "long": (-(2**63), 2**63 - 1)}


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def _whole(v, kind):
    d = _number(v)
    if d is None or d != d.to_integral_value():
        return None
    lo, hi = INT_RANGE[kind]
    return int(d) if lo <= int(d) <= hi else None


def _money(v):
    d = _number(v)
    if d is None:
        return None
    q = d.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return q if abs(q) < Decimal("1e16") else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return None


def expected_rows(bodies):
    out = []
    for body in bodies:
        try:
            doc = json.loads(body, parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("dados"), list):
            continue
        for e in doc["dados"]:
            if not isinstance(e, dict):
                continue
            row = []
            for f in CLAIM_FIELDS:
                v = e.get(f)
                if f in CLAIM_INT_FIELDS:
                    row.append(_whole(v, "int"))
                elif f in CLAIM_LONG_FIELDS:
                    row.append(_whole(v, "long"))
                elif f in CLAIM_MONEY_FIELDS:
                    row.append(_money(v))
                else:
                    row.append(_text(v))
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_python_json(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    bodies = pq.read_table(os.path.join(path, "claim_files.parquet"), columns=["body"]).column("body").to_pylist()
    want = sorted(map(repr, expected_rows(bodies)))
    got = sorted(map(repr, (tuple(r) for r in ingest.claims_from_documents(load(spark, path, "claim_files")).collect())))
    assert len(got) == len(want)
    assert got == want


def expected_reason(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparseable"
    if not isinstance(doc, dict) or doc.get("dados") is None:
        return "no_dados"
    if not isinstance(doc["dados"], list):
        return "not_array"
    if not doc["dados"]:
        return "empty"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quarantine_reasons_match_python_json(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(path, "claim_files.parquet"), columns=["file_name", "received_at", "body"]).to_pylist()
    want = sorted((r["file_name"], r["received_at"], expected_reason(r["body"])) for r in table if expected_reason(r["body"]))
    got = sorted(tuple(r) for r in ingest.document_problems(load(spark, path, "claim_files")).collect())
    assert got == want


def expected_drift(deliveries):
    """Counts by field, from Python's own reading of the documents."""
    found = {f: [0, 0, 0, 0, 0, set(), None] for f in CLAIM_FIELDS}
    elements = 0
    for number, (received_at, body) in enumerate(deliveries):
        if expected_reason(body):
            continue
        for element in json.loads(body)["dados"]:
            if not isinstance(element, dict):
                continue
            elements += 1
            for name, v in element.items():
                row = found.setdefault(name, [0, 0, 0, 0, 0, set(), None])
                kind = 1 if v is None else 2 if isinstance(v, str) else 3 if isinstance(v, int | float) and not isinstance(v, bool) else 4
                row[0] += 1
                row[kind] += 1
                row[5].add(number)
                row[6] = min(row[6] or received_at, received_at)
    for name, (present, *kinds, documents, first) in found.items():
        yield name, name in CLAIM_FIELDS, present, elements - present, *kinds, len(documents), first


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_field_drift_matches_python_json(spark, data_root, folder):
    if folder:
        documents = load(spark, os.path.join(data_root, folder), "claim_files")
    else:
        # Made-up documents with repeated, empty and odd names and every kind of value.
        bodies = [
            '{"dados": [{"ano": 1, "ano": "2", "ano": null}, {"": true, "=": [1, "x"], "Ano": {"ano": 1}}, 7, "{}", {}]}',
            r'{"dados": [{"a\"b": -1.5, "é": "", "lote": "5", "lote": 5}, {"lote": false}]}',
            '{"dados": [{"new": 1}',
        ]
        documents = spark.createDataFrame([("same name", b) for b in bodies], "file_name string, body string").selectExpr(
            "file_name", "timestamp_ntz'2023-01-01 00:00:00' AS received_at", "body"
        )
    deliveries = [(r.received_at, r.body) for r in documents.collect()]
    found = [tuple(r) for r in ingest.field_drift(documents).collect()]
    assert sorted(found) == sorted(expected_drift(deliveries))


def test_field_drift_without_documents(spark):
    found = ingest.field_drift(spark.createDataFrame([], "file_name string, received_at timestamp_ntz, body string")).collect()
    assert len(found) == len(CLAIM_FIELDS) and all(r.expected and r.present == r.missing == r.documents == 0 for r in found)
