"""Lake jobs over a staging folder: ingest, star tables, checks and refresh.

Each job takes a Spark session and the staging folder holding the input
tables (see :mod:`spendlake.sources.folder`) and returns a DataFrame. Jobs
that publish tables write them under a fresh folder in the session's
checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.taxid import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2, CPF_WEIGHTS_1, CPF_WEIGHTS_2
from spendlake.operators import ingest, quality, star
from spendlake.plans import lake
from spendlake.plans import sqltext as sql
from spendlake.schemas import (
    STAR_TABLES,
    TAB_COMPANY,
    TAB_COTAS,
    TAB_DEPUTY,
    TAB_EMPRESAS,
    TAB_EXPENSE,
    TAB_LOG,
    TAB_NATUREZAS,
    TAB_TIME,
    TableSpec,
)
from spendlake.sources.folder import load
from spendlake.sources.storage import append_rows, read_table, replace_table, scratch_folder


def claims(spark: SparkSession, folder: str) -> DataFrame:
    """The staged claim lines of a folder."""
    return load(spark, folder, "claim_records")


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The expense fact over a folder's claim lines (not stored)."""
    return star.expense_fact(claims(spark, folder))


def deputies(spark: SparkSession, folder: str) -> DataFrame:
    """The deputy dimension over a folder's claim lines (not stored)."""
    return star.deputy_dim(claims(spark, folder))


def times(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension over a folder's claim lines (not stored)."""
    return star.time_dim(claims(spark, folder))


def typed_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The typed register records of a folder."""
    return ingest.companies(load(spark, folder, "company_register"))


def typed_legal_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded legal-form lookup of a folder."""
    return ingest.legal_forms(load(spark, folder, "legal_forms"))


def companies(spark: SparkSession, folder: str) -> DataFrame:
    """The company dimension of a folder (not stored)."""
    return star.company_dim(typed_companies(spark, folder), typed_legal_forms(spark, folder))


def star_frames(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, str]]:
    """The four star tables as DataFrames (not stored), with their keys."""
    return {
        TAB_EXPENSE.name: (fact(spark, folder), TAB_EXPENSE.key),
        TAB_DEPUTY.name: (deputies(spark, folder), TAB_DEPUTY.key),
        TAB_TIME.name: (times(spark, folder), TAB_TIME.key),
        TAB_COMPANY.name: (companies(spark, folder), TAB_COMPANY.key),
    }


def published(spark: SparkSession, df: DataFrame, spec: TableSpec, purpose: str) -> DataFrame:
    """``df`` stored as a table under a fresh folder, and read back."""
    root = scratch_folder(spark, purpose)
    replace_table(spark, df, spec, root)
    return read_table(spark, spec, root)


# Typed layer.
def ingest_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered JSON documents into the typed claim table (by ``ano``)."""
    docs = load(spark, folder, "claim_files")
    return published(spark, ingest.claims_from_documents(docs), TAB_COTAS, "typed")


def ingest_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Register records typed and stored as ``tab_empresas``."""
    return published(spark, typed_companies(spark, folder), TAB_EMPRESAS, "typed")


def ingest_legal_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The legal-form lookup decoded from Windows-1252 and stored as ``tab_naturezas``."""
    return published(spark, typed_legal_forms(spark, folder), TAB_NATUREZAS, "typed")


def quarantine_claim_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that cannot be loaded, copied unchanged (with the reason)
    to a quarantine table; returns ``file_name``, ``received_at``, ``reason``."""
    docs = load(spark, folder, "claim_files")
    failing = ingest.documents_with_reason(docs).where(F.col("reason").isNotNull())
    stored = published(spark, failing, lake.QUARANTINE, "quarantine")
    return stored.select("file_name", "received_at", "reason")


def claim_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that delivered documents have, lack or add, with the kinds of their values."""
    return ingest.field_drift(load(spark, folder, "claim_files"))


# Star schema.
def expense_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The expense fact stored partitioned by ``accrual_year`` and read back."""
    return published(spark, fact(spark, folder), TAB_EXPENSE, "star")


def deputy_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The deputy dimension stored partitioned by ``legislature_year`` and read back."""
    return published(spark, deputies(spark, folder), TAB_DEPUTY, "star")


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension stored by ``year`` with files sorted by the raw issue text, read back."""
    return published(spark, star.time_dim(claims(spark, folder), keep_raw=True), TAB_TIME, "star")


def company_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The company dimension stored with files sorted by key (NULL first), read back."""
    return published(spark, companies(spark, folder), TAB_COMPANY, "star")


# Checks.
def _logged(spark: SparkSession, rows: DataFrame, at: dt.datetime) -> DataFrame:
    root = scratch_folder(spark, "log")
    append_rows(rows, TAB_LOG, root)
    return read_table(spark, TAB_LOG, root).where(F.col("log_time") == F.lit(at).cast("timestamp"))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``Row`` checks of the four star tables, appended to a check log and read back."""
    at = dt.datetime.now(dt.timezone.utc)
    return _logged(spark, quality.row_count_checks(star_frames(spark, folder), at), at)


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``Null Key`` checks of the four star tables, appended to a check log and read back."""
    at = dt.datetime.now(dt.timezone.utc)
    return _logged(spark, quality.null_key_checks(star_frames(spark, folder), at), at)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values per star table; the verdicts are appended to the
    check log as ``Unique Key`` rows."""
    at = dt.datetime.now(dt.timezone.utc)
    root = scratch_folder(spark, "log")
    report = quality.unique_key_checks(star_frames(spark, folder))
    stored = published(spark, report, TableSpec("unique_key_report", report.schema), "checks")
    append_rows(quality.unique_key_log_rows(stored, at), TAB_LOG, root)
    return stored


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose deputy, company supplier or issue time has no dimension row, with their net."""
    return quality.foreign_key_checks(fact(spark, folder), deputies(spark, folder), times(spark, folder), companies(spark, folder))


def claim_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking each rule; the failing lines go to a quarantine table."""
    failing = quality.failing_claim_lines(claims(spark, folder))
    stored = published(spark, failing, TableSpec("claim_lines_quarantine", failing.schema), "quarantine")
    return quality.rule_counts_from_failing(stored)


def check_log_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest logged result of each check on each table, parsed from the earlier log."""
    return quality.latest_checks(load(spark, folder, "check_log"))


def check_log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged refresh day: rows, distinct, failed and missing checks, and the time window."""
    return quality.check_runs(load(spark, folder, "check_log"))


# Refresh.
def _refresh_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return claims(spark, folder), load(spark, folder, "company_register"), load(spark, folder, "legal_forms")


def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild into a fresh lake; returns the run's eight log rows."""
    root = scratch_folder(spark, "lake")
    lines, register, lookup = _refresh_inputs(spark, folder)
    return lake.refresh(spark, lines, register, lookup, f"{root}/sor", f"{root}/sot")


def resume_lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh that stopped after publishing the typed layer and the fact,
    then a complete rerun; returns each star table's row count, which equal
    those of one clean run because every step replaces its table whole."""
    root = scratch_folder(spark, "lake")
    typed, sot = f"{root}/sor", f"{root}/sot"
    lines, register, lookup = _refresh_inputs(spark, folder)
    layer = lake.write_typed_layer(spark, lines, register, lookup, typed)
    lake.publish_tables(spark, layer + lake.write_star(spark, layer, sot, only=(TAB_EXPENSE.name,)))
    lake.refresh(spark, lines, register, lookup, typed, sot)
    parts = [
        read_table(spark, spec, sot).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(spec.name).alias("table_name"), "row_count"
        )
        for spec in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_claim_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Reload accrual year ``year`` into a fresh lake and return its fact rows."""
    root = scratch_folder(spark, "lake")
    return lake.load_claim_year(spark, claims(spark, folder), year, f"{root}/sor", f"{root}/sot")


# What the jobs return, stated in SQL (DuckDB) over the staged tables.
EXPENSE_FACT_SQL = f"""
SELECT idDocumento AS receipt_id,
       numeroDeputadoID AS deputy_id,
       {sql.supplier_key('cnpjCPF')} AS supplier_id,
       {sql.issue_time('dataEmissao')} AS receipt_time,
       {sql.digits_int('tipoDocumento')} AS expense_type,
       descricao AS expense_description,
       urlDocumento AS receipt_url,
       {sql.money_sum('valorDocumento')} AS receipt_amount,
       {sql.money_sum('valorGlosa')} AS canceled_amount,
       {sql.money_sum('valorLiquido')} AS net_amount,
       ano AS accrual_year
FROM claim_records
WHERE {sql.NON_SENTINEL}
GROUP BY idDocumento, numeroDeputadoID, cnpjCPF, dataEmissao, tipoDocumento, descricao, urlDocumento, ano
"""

DEPUTY_DIM_SQL = f"""
SELECT DISTINCT numeroDeputadoID AS deputy_id,
       {sql.digits_int('cpf', 'BIGINT')} AS person_id,
       nomeParlamentar AS deputy_name,
       siglaPartido AS deputy_party,
       siglaUF AS deputy_state,
       legislatura AS legislature_year
FROM claim_records
"""

TIME_DIM_SQL = f"""
SELECT t AS full_datetime,
       CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day,
       CAST(week(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year,
       CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT {sql.issue_time('dataEmissao')} AS t
      FROM (SELECT DISTINCT dataEmissao FROM claim_records WHERE {sql.NON_SENTINEL}))
"""

# The company dimension with labels left as Windows-1252 bytes: the same
# rows and distinctness as the decoded table (decoding is one-to-one).
COMPANY_DIM_BYTES_SQL = f"""
SELECT DISTINCT {sql.company_key("NULLIF(r.cnpj_root, '')")} AS company_id,
       NULLIF(r.corporate_name, '') AS company_name,
       f.label_cp1252 AS company_classification
FROM company_register r
LEFT JOIN legal_forms f ON {sql.digits_int('r.legal_form_code')} = {sql.digits_int('f.code')}
"""

LOAD_CLAIM_YEAR_SQL = f"SELECT * FROM ({EXPENSE_FACT_SQL}) WHERE accrual_year = 2020"

CHECK_UNIQUE_KEYS_SQL = f"""
WITH tab_expense AS ({EXPENSE_FACT_SQL}), tab_deputy AS ({DEPUTY_DIM_SQL}),
     tab_time AS ({TIME_DIM_SQL}), tab_company AS ({COMPANY_DIM_BYTES_SQL}),
     keys AS (
       SELECT 'tab_expense' AS table_name, 'receipt_id' AS key_column, CAST(receipt_id AS VARCHAR) AS k FROM tab_expense
       UNION ALL SELECT 'tab_deputy', 'deputy_id', CAST(deputy_id AS VARCHAR) FROM tab_deputy
       UNION ALL SELECT 'tab_time', 'full_datetime', CAST(full_datetime AS VARCHAR) FROM tab_time
       UNION ALL SELECT 'tab_company', 'company_id', company_id FROM tab_company),
     per_key AS (SELECT table_name, key_column, k, count(*) AS n FROM keys WHERE k IS NOT NULL GROUP BY ALL),
     tables AS (SELECT * FROM (VALUES ('tab_expense', 'receipt_id'), ('tab_deputy', 'deputy_id'),
                                      ('tab_time', 'full_datetime'), ('tab_company', 'company_id')) t(table_name, key_column))
SELECT t.table_name, t.key_column,
       CAST(count(p.k) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS rows_with_repeated_keys,
       count(p.k) = 0 AS passed
FROM tables t LEFT JOIN (SELECT * FROM per_key WHERE n >= 2) p USING (table_name, key_column)
GROUP BY ALL
"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH f AS ({EXPENSE_FACT_SQL}), d AS ({DEPUTY_DIM_SQL}), t AS ({TIME_DIM_SQL}), c AS ({COMPANY_DIM_BYTES_SQL})
SELECT 'deputy' AS check_name, count(*) AS orphan_rows, CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2)) AS orphan_net_amount
FROM f WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.deputy_id = f.deputy_id)
UNION ALL
SELECT 'company', count(*), CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2))
FROM f WHERE starts_with(supplier_id, 'J') AND NOT EXISTS (SELECT 1 FROM c WHERE c.company_id = f.supplier_id)
UNION ALL
SELECT 'time', count(*), CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28,2))
FROM f WHERE receipt_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.full_datetime = f.receipt_time)
"""

_PARSED_LOG_SQL = """
SELECT check_type, log_message, log_time,
       starts_with(log_message, 'Data quality succeeded.') AS passed,
       regexp_extract(log_message, '^[^.]*\\. (\\S+)', 1) AS table_name,
       TRY_CAST(regexp_extract(log_message, ' with ([0-9]+)', 1) AS BIGINT) AS count
FROM check_log
"""

CHECK_LOG_LATEST_SQL = f"""
SELECT table_name, check_type, arg_max_null(passed, log_time) AS passed, arg_max_null(count, log_time) AS count,
       max(log_time) AS log_time
FROM ({_PARSED_LOG_SQL}) GROUP BY table_name, check_type
"""

CHECK_LOG_RUNS_SQL = f"""
SELECT CAST(log_time AS DATE) AS run_date,
       count(*) AS logged_rows,
       count(DISTINCT (check_type, table_name)) AS distinct_checks,
       count(DISTINCT CASE WHEN NOT passed THEN (check_type, table_name) END) AS failed_checks,
       8 - count(DISTINCT (check_type, table_name)) AS missing_checks,
       min(log_time) AS first_time,
       max(log_time) AS last_time
FROM ({_PARSED_LOG_SQL}) GROUP BY ALL
"""

RESUME_LAKE_REFRESH_SQL = f"""
SELECT 'tab_expense' AS table_name, count(*) AS row_count FROM ({EXPENSE_FACT_SQL})
UNION ALL SELECT 'tab_deputy', count(*) FROM ({DEPUTY_DIM_SQL})
UNION ALL SELECT 'tab_time', count(*) FROM ({TIME_DIM_SQL})
UNION ALL SELECT 'tab_company', count(*) FROM ({COMPANY_DIM_BYTES_SQL})
"""

CLAIM_RULE_VIOLATIONS_SQL = f"""
WITH v AS (SELECT cnpjCPF AS text, {sql.tax_id_ok('cnpjCPF', (CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2), (CPF_WEIGHTS_1, CPF_WEIGHTS_2))} AS ok
           FROM (SELECT DISTINCT cnpjCPF FROM claim_records)),
     l AS (SELECT c.*, coalesce(v.ok, false) AS tax_ok, {sql.issue_time('c.dataEmissao')} AS t
           FROM claim_records c LEFT JOIN v ON c.cnpjCPF IS NOT DISTINCT FROM v.text)
SELECT 'receipt_id' AS rule, count(*) FILTER (WHERE idDocumento IS NULL OR idDocumento = 0) AS failing_lines FROM l
UNION ALL SELECT 'tax_id', count(*) FILTER (WHERE NOT tax_ok) FROM l
UNION ALL SELECT 'issue_time', count(*) FILTER (WHERE t IS NULL) FROM l
UNION ALL SELECT 'net_amount', count(*) FILTER (WHERE {sql.money('valorLiquido')} IS DISTINCT FROM
                                                      {sql.money('valorDocumento')} - coalesce({sql.money('valorGlosa')}, 0)) FROM l
UNION ALL SELECT 'negative_gross', count(*) FILTER (WHERE valorDocumento < 0) FROM l
UNION ALL SELECT 'issue_after_accrual', count(*) FILTER (WHERE t >= {sql.next_month_start('ano', 'mes')}) FROM l
"""

INGEST_COMPANIES_SQL = f"""
SELECT NULLIF(cnpj_root, '') AS cnpjBasico,
       NULLIF(corporate_name, '') AS razaoSocial,
       {sql.digits_int('legal_form_code')} AS codigoNatureza,
       {sql.digits_int('role_code')} AS qualificacaoResponsavel,
       {sql.decimal_comma("NULLIF(capital_text, '')")} AS capitalSocial,
       {sql.digits_int('size_code')} AS porte,
       NULLIF(federal_body, '') AS enteFederativoRsponsavel
FROM company_register
"""

# The company dimension joined to the fact, labels as Windows-1252 bytes.
EXPENSE_WITH_COMPANY_BYTES_SQL = f"""
SELECT f.*, c.company_name, c.company_classification
FROM ({EXPENSE_FACT_SQL}) f
LEFT JOIN ({COMPANY_DIM_BYTES_SQL}) c ON f.supplier_id = c.company_id
"""


def _field_kinds() -> list[tuple[str, str]]:
    from spendlake.schemas import CLAIM_FIELDS, CLAIM_INT_FIELDS, CLAIM_LONG_FIELDS, CLAIM_MONEY_FIELDS

    def kind(n: str) -> str:
        if n in CLAIM_INT_FIELDS:
            return "int"
        if n in CLAIM_LONG_FIELDS:
            return "long"
        return "money" if n in CLAIM_MONEY_FIELDS else "text"

    return [(n, kind(n)) for n in CLAIM_FIELDS]


CLAIM_FIELD_KINDS = _field_kinds()

INGEST_CLAIMS_SQL = sql.claims_from_documents("claim_files", CLAIM_FIELD_KINDS)

QUARANTINE_CLAIM_FILES_SQL = """
SELECT file_name, received_at, reason FROM (
  SELECT file_name, received_at,
         CASE WHEN NOT json_valid(body) THEN 'unparseable'
              WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.dados'), 'NULL') = 'NULL' THEN 'no_dados'
              WHEN json_type(body, '$.dados') <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(body, '$.dados') = 0 THEN 'empty' END AS reason
  FROM claim_files)
WHERE reason IS NOT NULL
"""

INGEST_LEGAL_FORMS_SQL = f"""
SELECT {sql.digits_int('code')} AS codigoNatureza, {sql.cp1252_text('label_cp1252')} AS descricaoNatureza
FROM legal_forms
"""

COMPANY_DIM_SQL = f"""
SELECT DISTINCT {sql.company_key("NULLIF(r.cnpj_root, '')")} AS company_id,
       NULLIF(r.corporate_name, '') AS company_name,
       {sql.cp1252_text('f.label_cp1252')} AS company_classification
FROM company_register r
LEFT JOIN legal_forms f ON {sql.digits_int('r.legal_form_code')} = {sql.digits_int('f.code')}
"""
