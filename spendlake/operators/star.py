"""The star schema: an expense fact with deputy, time and company dimensions.

All four builders take DataFrames and return DataFrames; storage is left to
:mod:`spendlake.sources.storage`. They accept claim lines either from the
typed claim layer (amounts as ``decimal(18,2)``) or as staged (amounts as
doubles): every amount is rounded half up to cents before summing.

Grains follow the published tables and are deliberately not unique:

- the fact groups on eight *raw* claim fields and derives keys afterwards,
  so two spellings of one time or two branches of one company stay apart;
- the deputy dimension holds every distinct attribute tuple, so a deputy who
  changed party has several rows;
- the time dimension holds one row per distinct raw issue-time text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import company_key, supplier_key
from spendlake.functions.parsing import digits_int, digits_long, issue_time, money

# Raw claim fields that identify one fact row.
RECEIPT_GROUPING = (
    "idDocumento",
    "numeroDeputadoID",
    "cnpjCPF",
    "dataEmissao",
    "tipoDocumento",
    "descricao",
    "urlDocumento",
    "ano",
)

FACT_COLUMNS = (
    "receipt_id",
    "deputy_id",
    "supplier_id",
    "receipt_time",
    "expense_type",
    "expense_description",
    "receipt_url",
    "receipt_amount",
    "canceled_amount",
    "net_amount",
    "accrual_year",
)


def not_sentinel(claims: DataFrame) -> DataFrame:
    """Claim lines with a real receipt id (neither 0 nor NULL)."""
    return claims.where(F.col("idDocumento") != 0)


def receipt_sums(claims: DataFrame, *more: Column) -> DataFrame:
    """Per raw receipt grouping, the three amounts summed over its lines, and ``more`` aggregates."""
    return not_sentinel(claims).groupBy(*RECEIPT_GROUPING).agg(
        F.sum(money("valorDocumento")).alias("receipt_amount"),
        F.sum(money("valorGlosa")).alias("canceled_amount"),
        F.sum(money("valorLiquido")).alias("net_amount"),
        *more,
    )


def fact_from_sums(sums: DataFrame, keep_raw: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive the fact columns from per-receipt sums; ``keep`` names columns to carry along."""
    cols = [
        F.col("idDocumento").alias("receipt_id"),
        F.col("numeroDeputadoID").alias("deputy_id"),
        supplier_key("cnpjCPF").alias("supplier_id"),
        issue_time("dataEmissao").alias("receipt_time"),
        digits_int("tipoDocumento").alias("expense_type"),
        F.col("descricao").alias("expense_description"),
        F.col("urlDocumento").alias("receipt_url"),
        F.col("receipt_amount"),
        F.col("canceled_amount"),
        F.col("net_amount"),
        F.col("ano").alias("accrual_year"),
    ]
    if keep_raw:
        cols += [F.col(c).alias(f"raw_{c}") for c in RECEIPT_GROUPING]
    return sums.select(*cols, *keep)


def expense_fact(claims: DataFrame, keep_raw: bool = False) -> DataFrame:
    """The expense fact: non-sentinel claim lines summed per raw receipt
    grouping, with supplier key, issue time and document type derived.

    A filter on ``accrual_year`` is pushed through the aggregate to the scan
    of ``ano``, so one year reads one year."""
    return fact_from_sums(receipt_sums(claims), keep_raw)


def expense_fact_by_year(claims: DataFrame) -> DataFrame:
    """:func:`expense_fact` for storing by accrual year: each task has the facts of one year or
    few. Lines are dealt out by year and receipt before they are summed, so they are shuffled once."""
    amounts = "valorDocumento", "valorGlosa", "valorLiquido"
    lines = not_sentinel(claims).select(*RECEIPT_GROUPING, *[money(c).alias(c) for c in amounts])
    return expense_fact(lines.repartitionByRange("ano", *[c for c in RECEIPT_GROUPING if c != "ano"]))


def deputy_dim(claims: DataFrame, *by: str) -> DataFrame:
    """Every distinct deputy attribute tuple on any claim line, sentinel
    lines included; for each value of the claim columns ``by``, if given."""
    return claims.select(
        F.col("numeroDeputadoID").alias("deputy_id"),
        digits_long("cpf").alias("person_id"),
        F.col("nomeParlamentar").alias("deputy_name"),
        F.col("siglaPartido").alias("deputy_party"),
        F.col("siglaUF").alias("deputy_state"),
        F.col("legislatura").alias("legislature_year"),
        *by,
    ).distinct()


def time_dim(claims: DataFrame, *by: str, keep_raw: bool = False) -> DataFrame:
    """Calendar parts of each distinct raw issue-time text on non-sentinel
    lines. Deduplicates the text before parsing, so two spellings of one
    instant give two equal rows and each unreadable text an all-NULL row.
    ``by`` names claim columns for each value of which the texts are listed.

    ``week`` is the ISO week while ``year`` is the calendar year, and
    ``weekday`` counts Monday as 0."""
    raw = not_sentinel(claims).select(F.col("dataEmissao").alias("raw_issue_time"), *by).distinct()
    t = issue_time("raw_issue_time")
    cols = [
        t.alias("full_datetime"),
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.weekday(t).alias("weekday"),
    ]
    if keep_raw:
        cols.append(F.col("raw_issue_time"))
    return raw.select(*cols, *by)


def company_dim(companies: DataFrame, legal_forms: DataFrame) -> DataFrame:
    """Every typed register record with its company key and legal-form label.

    Output rows are distinct over the three columns."""
    forms = legal_forms.select(
        F.col("codigoNatureza").alias("_form_code"), F.col("descricaoNatureza").alias("company_classification")
    )
    joined = companies.join(forms, companies["codigoNatureza"] == forms["_form_code"], "left")
    return joined.select(
        company_key("cnpjBasico").alias("company_id"),
        F.col("razaoSocial").alias("company_name"),
        F.col("company_classification"),
    ).distinct()
