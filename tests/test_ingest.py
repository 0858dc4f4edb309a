"""Raw-file readers and typing. The documents, register shards and lookup
written here are made up for the tests, including the broken ones."""

import json
import os

import golden

from spendlake.operators import ingest

GOOD = {
    "dados": [
        {"ano": 2017, "idDocumento": 11, "numeroDeputadoID": 5, "valorDocumento": 1.005, "cpf": 0, "extra": 1},
        {"ano": "2018", "idDocumento": "12", "numeroDeputadoID": "5", "valorDocumento": "1.5", "mes": "1.5"},
        7,
    ]
}


def _write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_legal_forms_from_bytes(spark):
    forms = ingest.legal_forms(golden.legal_forms(spark))
    assert {tuple(r) for r in forms.collect()} == {(int(c), label) for c, label in golden.LABELS.items()}
