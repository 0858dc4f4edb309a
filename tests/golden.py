"""Small made-up inputs with known outputs, shared by the tests.

Every row is invented for the tests: deputies, tax ids, companies and
amounts are not real.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlake.schemas import CLAIM_LINE_COLUMNS, CLAIM_LINES

# Deputies: (numeroDeputadoID, cpf, nomeParlamentar, siglaPartido, siglaUF, legislatura)
_A = (1, "00000000123", "ANA", "PA", "SP", 2015)
_B = (2, "22222222222", "BRUNO", "PB", "RJ", 2015)
_B2 = (2, "22222222222", "BRUNO", "PB", "RJ", 2011)
_C = (3, "", "BANCADA X", "PC", "DF", 2015)

# Claims: deputy, idDocumento, cnpjCPF, dataEmissao, ano, gross, disallowed, net
_CLAIMS = [
    (_A, 101, "123.456.780/0010-0", "2017-01-01T00:00:00", 2017, 100.00, 10.00, 90.00),
    (_A, 101, "123.456.780/0010-0", "2017-01-01T00:00:00", 2017, 50.00, 0.00, 50.00),
    (_A, 101, "123.456.780/0020-0", "2017-01-01T00:00:00", 2017, 5.00, 0.00, 5.00),
    (_A, 102, "987.654.321/00  - ", "2016-12-30T14:30:00", 2017, 20.00, None, 20.00),
    (_B, 103, "000.000.420/0010-0", "2017-01-01", 2017, 120.00, 0.00, 120.00),
    (_B2, 104, "", "", 2017, -20.00, 0.00, -20.00),
    (_C, 0, "", "2017-05-05T00:00:00", 2017, 999.00, 0.00, 999.00),
    (_A, None, "", "2017-06-06T00:00:00", 2017, 888.00, 0.00, 888.00),
    (_A, 105, None, "2018-03-05T09:00:00", 2018, 7.00, 0.00, 7.00),
]


def claim_rows() -> list[tuple]:
    rows = []
    for i, (dep, doc, tax, issued, ano, gross, glosa, net) in enumerate(_CLAIMS):
        dep_id, cpf, name, party, uf, leg = dep
        values = dict.fromkeys(CLAIM_LINE_COLUMNS)
        values.update(
            idDocumento=doc,
            numeroDeputadoID=dep_id,
            cpf=cpf,
            nomeParlamentar=name,
            siglaPartido=party,
            siglaUF=uf,
            legislatura=leg,
            cnpjCPF=tax,
            dataEmissao=issued,
            ano=ano,
            mes=1,
            valorDocumento=gross,
            valorGlosa=glosa,
            valorLiquido=net,
            tipoDocumento="0",
            descricao="FUEL",
            source_file="cota-test.json",
            loaded_at=dt.datetime(2018, 1, 1) + dt.timedelta(hours=i),
        )
        rows.append(tuple(values[c] for c in CLAIM_LINE_COLUMNS))
    return rows


def claims(spark):
    return spark.createDataFrame(claim_rows(), CLAIM_LINES)


REGISTER_ROWS = [
    ("12345678", "ALFA LTDA", "2062", "49", "1000,50", "01", "", "companies-0.csv"),
    ("00000042", "BETA; FILHOS", "3999", "16", "0,00", "05", "", "companies-0.csv"),
    ("12345678", "ALFA LTDA", "2062", "49", "2000,00", "01", "", "companies-1.csv"),
    ("7", "GAMA SA", "9999", "10", "1.000,50", "05", "", "companies-1.csv"),
    ("", "SEM RAIZ", "2062", "49", "", "", "", "companies-1.csv"),
]
REGISTER_SCHEMA = (
    "cnpj_root string, corporate_name string, legal_form_code string, role_code string, "
    "capital_text string, size_code string, federal_body string, shard string"
)

LABELS = {"2062": "Sociedade Empresária Limitada", "3999": "Associação – Privada"}


def register(spark):
    return spark.createDataFrame(REGISTER_ROWS, REGISTER_SCHEMA)


def legal_forms(spark):
    rows = [(code, bytearray(label.encode("cp1252"))) for code, label in LABELS.items()]
    return spark.createDataFrame(rows, "code string, label_cp1252 binary")


EXPECTED_FACT = {
    (101, 1, "J012345678", dt.datetime(2017, 1, 1), 0, "FUEL", None, Decimal("150.00"), Decimal("10.00"), Decimal("140.00"), 2017),
    (101, 1, "J012345678", dt.datetime(2017, 1, 1), 0, "FUEL", None, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"), 2017),
    (102, 1, "F987654321", dt.datetime(2016, 12, 30, 14, 30), 0, "FUEL", None, Decimal("20.00"), None, Decimal("20.00"), 2017),
    (103, 2, "J000000042", dt.datetime(2017, 1, 1), 0, "FUEL", None, Decimal("120.00"), Decimal("0.00"), Decimal("120.00"), 2017),
    (104, 2, "J0", None, 0, "FUEL", None, Decimal("-20.00"), Decimal("0.00"), Decimal("-20.00"), 2017),
    (105, 1, None, dt.datetime(2018, 3, 5, 9), 0, "FUEL", None, Decimal("7.00"), Decimal("0.00"), Decimal("7.00"), 2018),
}

EXPECTED_DEPUTY = {
    (1, 123, "ANA", "PA", "SP", 2015),
    (2, 22222222222, "BRUNO", "PB", "RJ", 2015),
    (2, 22222222222, "BRUNO", "PB", "RJ", 2011),
    (3, None, "BANCADA X", "PC", "DF", 2015),
}

EXPECTED_TIME = sorted(
    [
        (None, None, None, None, None, None, None),
        (dt.datetime(2016, 12, 30, 14, 30), 14, 30, 52, 12, 2016, 4),
        (dt.datetime(2017, 1, 1), 0, 1, 52, 1, 2017, 6),
        (dt.datetime(2017, 1, 1), 0, 1, 52, 1, 2017, 6),
        (dt.datetime(2018, 3, 5, 9), 9, 5, 10, 3, 2018, 0),
    ],
    key=repr,
)

EXPECTED_COMPANY = {
    (None, "SEM RAIZ", "Sociedade Empresária Limitada"),
    ("J000000007", "GAMA SA", None),
    ("J000000042", "BETA; FILHOS", "Associação – Privada"),
    ("J012345678", "ALFA LTDA", "Sociedade Empresária Limitada"),
}


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
