"""Schemas of the raw inputs, the typed layer and the star schema.

Every table the lake writes has a :class:`TableSpec`: its name, schema, key
column, partition column, the column its files are sorted by, and how many
rows a file may have (0: any number). Readers use
the declared schema, so an empty partitioned table still reads back (Spark
cannot infer the schema of a table without files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Fields of one claim element of a yearly export, grouped by their typed kind.
CLAIM_INT_FIELDS = (
    "ano",
    "codigoLegislatura",
    "legislatura",
    "mes",
    "numeroEspecificacaoSubCota",
    "numeroSubCota",
    "parcela",
)
CLAIM_LONG_FIELDS = ("idDeputado", "idDocumento", "numeroDeputadoID")
CLAIM_MONEY_FIELDS = ("valorDocumento", "valorGlosa", "valorLiquido")

# The 31 claim element fields in the typed table's column order.
CLAIM_FIELDS = (
    "ano",
    "cnpjCPF",
    "codigoLegislatura",
    "cpf",
    "dataEmissao",
    "descricao",
    "descricaoEspecificacao",
    "fornecedor",
    "idDeputado",
    "idDocumento",
    "legislatura",
    "lote",
    "mes",
    "nomeParlamentar",
    "numero",
    "numeroCarteiraParlamentar",
    "numeroDeputadoID",
    "numeroEspecificacaoSubCota",
    "numeroSubCota",
    "parcela",
    "passageiro",
    "ressarcimento",
    "restituicao",
    "siglaPartido",
    "siglaUF",
    "tipoDocumento",
    "trecho",
    "urlDocumento",
    "valorDocumento",
    "valorGlosa",
    "valorLiquido",
)


def claim_field_type(name: str) -> T.DataType:
    """Typed-layer type of one claim field."""
    if name in CLAIM_INT_FIELDS:
        return T.IntegerType()
    if name in CLAIM_LONG_FIELDS:
        return T.LongType()
    if name in CLAIM_MONEY_FIELDS:
        return MONEY
    return T.StringType()


TYPED_CLAIMS = T.StructType([T.StructField(n, claim_field_type(n)) for n in CLAIM_FIELDS])

# Staged claim lines: the 31 fields as delivered (amounts as doubles) plus
# the export file they came from and their arrival time in staging.
CLAIM_LINE_COLUMNS = (
    "idDocumento",
    "numeroDeputadoID",
    "idDeputado",
    "ano",
    "mes",
    "cnpjCPF",
    "cpf",
    "codigoLegislatura",
    "legislatura",
    "dataEmissao",
    "descricao",
    "descricaoEspecificacao",
    "fornecedor",
    "lote",
    "nomeParlamentar",
    "numero",
    "numeroCarteiraParlamentar",
    "numeroEspecificacaoSubCota",
    "numeroSubCota",
    "parcela",
    "passageiro",
    "ressarcimento",
    "restituicao",
    "siglaPartido",
    "siglaUF",
    "tipoDocumento",
    "trecho",
    "urlDocumento",
    "valorDocumento",
    "valorGlosa",
    "valorLiquido",
    "source_file",
    "loaded_at",
)


def _staged_type(name: str) -> T.DataType:
    if name in CLAIM_MONEY_FIELDS:
        return T.DoubleType()
    if name == "loaded_at":
        return T.TimestampNTZType()
    return claim_field_type(name)


CLAIM_LINES = T.StructType([T.StructField(n, _staged_type(n)) for n in CLAIM_LINE_COLUMNS])

CLAIM_DOCUMENTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Positional fields of a register CSV record, in file order.
REGISTER_CSV_FIELDS = (
    "cnpj_root",
    "corporate_name",
    "legal_form_code",
    "role_code",
    "capital_text",
    "size_code",
    "federal_body",
)
REGISTER_CSV = T.StructType([T.StructField(n, T.StringType()) for n in REGISTER_CSV_FIELDS])

TYPED_COMPANIES = T.StructType(
    [
        T.StructField("cnpjBasico", T.StringType()),
        T.StructField("razaoSocial", T.StringType()),
        T.StructField("codigoNatureza", T.IntegerType()),
        T.StructField("qualificacaoResponsavel", T.IntegerType()),
        T.StructField("capitalSocial", T.DoubleType()),
        T.StructField("porte", T.IntegerType()),
        T.StructField("enteFederativoRsponsavel", T.StringType()),
    ]
)

TYPED_LEGAL_FORMS = T.StructType(
    [
        T.StructField("codigoNatureza", T.IntegerType()),
        T.StructField("descricaoNatureza", T.StringType()),
    ]
)

EXPENSE = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("deputy_id", T.LongType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("receipt_time", T.TimestampNTZType()),
        T.StructField("expense_type", T.IntegerType()),
        T.StructField("expense_description", T.StringType()),
        T.StructField("receipt_url", T.StringType()),
        T.StructField("receipt_amount", MONEY_SUM),
        T.StructField("canceled_amount", MONEY_SUM),
        T.StructField("net_amount", MONEY_SUM),
        T.StructField("accrual_year", T.IntegerType()),
    ]
)

DEPUTY = T.StructType(
    [
        T.StructField("deputy_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("deputy_name", T.StringType()),
        T.StructField("deputy_party", T.StringType()),
        T.StructField("deputy_state", T.StringType()),
        T.StructField("legislature_year", T.IntegerType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("full_datetime", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_classification", T.StringType()),
    ]
)

CHECK_LOG = T.StructType(
    [
        T.StructField("check_type", T.StringType()),
        T.StructField("log_message", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A new schema: ``schema`` followed by ``fields`` (``StructType.add``
    would change the shared schema in place)."""
    return T.StructType([*schema.fields, *[T.StructField(n, t) for n, t in fields]])


@dataclass(frozen=True)
class TableSpec:
    """How one lake table is stored: schema, key, layout and file order."""

    name: str
    schema: T.StructType
    key: str | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rows_per_file: int = 0
    #: Rows come grouped by partition (or nearly so), as yearly exports do, and are written by the tasks that hold them.
    grouped: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TAB_COTAS = TableSpec("tab_cotas", TYPED_CLAIMS, partition_by="ano", grouped=True)
TAB_EMPRESAS = TableSpec("tab_empresas", TYPED_COMPANIES)
TAB_NATUREZAS = TableSpec("tab_naturezas", TYPED_LEGAL_FORMS, key="codigoNatureza")
TAB_EXPENSE = TableSpec("tab_expense", EXPENSE, key="receipt_id", partition_by="accrual_year", grouped=True)
TAB_DEPUTY = TableSpec("tab_deputy", DEPUTY, key="deputy_id", partition_by="legislature_year")
TAB_TIME = TableSpec("tab_time", TIME, key="full_datetime", partition_by="year", sort_by=("raw_issue_time",))
TAB_COMPANY = TableSpec("tab_company", COMPANY, key="company_id", sort_by=("company_id",))
TAB_LOG = TableSpec("tab_log", CHECK_LOG)

STAR_TABLES = (TAB_EXPENSE, TAB_DEPUTY, TAB_TIME, TAB_COMPANY)
