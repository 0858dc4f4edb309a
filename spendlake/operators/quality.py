"""Data-quality checks over the star schema and the staged claims.

The published checks log one row per table and check:

- ``Row``: passes when the table has rows;
- ``Null Key``: passes when no row has a NULL key.

Both read each table once (one aggregate per table for both checks), and a
run's rows share one ``log_time``. Failed checks only log. The checks the
published job never ran are here too: repeated keys, orphan foreign keys and
per-line rule violations of the raw claims.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.parsing import issue_time, money, next_month_start
from spendlake.functions.taxid import has_check_digits, only_digits, with_tax_id_validity

SUCCEEDED = "Data quality succeeded."
FAILED = "Data quality check failed."


def _at(at: dt.datetime | None) -> Column:
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def _table_counts(name: str, df: DataFrame, key: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows", "null_keys")


def table_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: row count and NULL-key count, one scan each."""
    parts = [_table_counts(name, df, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_rows(counts: DataFrame, at: Column) -> DataFrame:
    ok = F.col("rows") > 0
    msg = F.format_string("%s %s with %d records", F.when(ok, SUCCEEDED).otherwise(FAILED), F.col("table_name"), F.col("rows"))
    return counts.select(F.lit("Row").alias("check_type"), msg.alias("log_message"), at.alias("log_time"), "table_name")


def _null_rows(counts: DataFrame, at: Column) -> DataFrame:
    ok = F.col("null_keys") == 0
    msg = F.format_string(
        "%s %s with %d null values on primary key %s",
        F.when(ok, SUCCEEDED).otherwise(FAILED),
        F.col("table_name"),
        F.col("null_keys"),
        F.col("key_column"),
    )
    return counts.select(F.lit("Null Key").alias("check_type"), msg.alias("log_message"), at.alias("log_time"), "table_name")


def row_count_checks(tables: Mapping[str, tuple[DataFrame, str]], at: dt.datetime | None = None) -> DataFrame:
    """``Row`` log rows: passes when a table has any rows."""
    return _row_rows(table_counts(tables), _at(at)).drop("table_name")


def null_key_checks(tables: Mapping[str, tuple[DataFrame, str]], at: dt.datetime | None = None) -> DataFrame:
    """``Null Key`` log rows: passes when no row has a NULL key."""
    return _null_rows(table_counts(tables), _at(at)).drop("table_name")


def all_checks(tables: Mapping[str, tuple[DataFrame, str]], at: dt.datetime | None = None) -> DataFrame:
    """Both checks from one aggregate per table: the ``Row`` rows, then the
    ``Null Key`` rows, in the order the tables are given."""
    return checks_of_counts(table_counts(tables), list(tables), at)


def checks_of_counts(counts: DataFrame, names: list[str], at: dt.datetime | None = None) -> DataFrame:
    """Log rows of both checks for :func:`table_counts` taken before, tables in the order of ``names``."""
    t = _at(at)
    order = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    rows = _row_rows(counts, t).withColumn("_o", order[F.col("table_name")])
    nulls = _null_rows(counts, t).withColumn("_o", order[F.col("table_name")] + len(names))
    return rows.unionByName(nulls).orderBy("_o").drop("_o", "table_name")


def unique_key_checks(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: how many non-NULL key values occur on two or more rows,
    and how many rows carry them."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        repeated = per_key.where(F.col("n") >= 2)
        parts.append(
            repeated.agg(
                F.count(F.lit(1)).alias("repeated_keys"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_with_repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "repeated_keys",
                "rows_with_repeated_keys",
                (F.col("repeated_keys") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_log_rows(report: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Check-log rows (type ``Unique Key``) for a :func:`unique_key_checks` report."""
    msg = F.format_string(
        "%s %s with %d repeated values on primary key %s",
        F.when(F.col("passed"), SUCCEEDED).otherwise(FAILED),
        F.col("table_name"),
        F.col("repeated_keys"),
        F.col("key_column"),
    )
    return report.select(F.lit("Unique Key").alias("check_type"), msg.alias("log_message"), _at(at).alias("log_time"))


def foreign_key_checks(fact: DataFrame, deputies: DataFrame, times: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact rows whose deputy, company supplier or issue time has no row in
    its dimension. NULL deputies count as orphans; NULL supplier keys and
    times are not checked, and person suppliers have no dimension.

    The fact is computed once and summed per key. Keys meet those of the
    dimensions in one more sum: the planner would move a join below the
    fact's own sums, where it shuffles whole claim lines."""
    checks = {
        "deputy": ("deputy_id", F.lit(True), deputies.select(F.col("deputy_id").alias("_k"))),
        "company": ("supplier_id", F.col("supplier_id").startswith("J"), companies.select(F.col("company_id").alias("_k"))),
        "time": ("receipt_time", F.col("receipt_time").isNotNull(), times.select(F.col("full_datetime").alias("_k"))),
    }
    asked = F.array(*[F.when(c, F.struct(F.lit(name).alias("check"), F.col(key).cast("string").alias("key"))) for name, (key, c, _) in checks.items()])
    found = fact.select(F.explode(F.array_compact(asked)).alias("_c"), "net_amount").groupBy("_c.check", "_c.key")
    rows = found.agg(F.count(F.lit(1)).alias("_rows"), F.sum("net_amount").cast("decimal(38,2)").alias("_net")).withColumn("_known", F.lit(False))
    for name, (_, _, keys) in checks.items():
        known = keys.where(F.col("_k").isNotNull()).distinct().select(F.lit(name).alias("check"), F.col("_k").cast("string").alias("key"))
        rows = rows.unionByName(known.withColumn("_known", F.lit(True)), allowMissingColumns=True)
    per_key = rows.groupBy("check", "key").agg(F.sum("_rows").alias("_rows"), F.sum("_net").alias("_net"), F.max("_known").alias("_known"))
    orphans = per_key.where(~F.col("_known"))
    sums = [f(F.when(F.col("check") == name, F.col(c))).alias(f"{name}{c}") for name in checks for f, c in ((F.sum, "_rows"), (F.sum, "_net"))]
    listed = F.array(*[F.struct(
        F.lit(name).alias("check_name"),
        F.coalesce(F.col(f"{name}_rows"), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.col(f"{name}_net"), F.lit(0)).cast("decimal(28,2)").alias("orphan_net_amount"),
    ) for name in checks])
    return orphans.agg(*sums).select(F.inline(listed))


# Masks a well-formed supplier tax id may have: a company id, or a person id
# laid into the company mask with its last positions blank.
_COMPANY_MASK = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]$"
_PERSON_MASK = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}/[0-9]{2}  - $"

CLAIM_RULES = ("receipt_id", "tax_id", "issue_time", "net_amount", "negative_gross", "issue_after_accrual")


def tax_id_verdicts(texts: DataFrame, column: str = "cnpjCPF") -> DataFrame:
    """Per distinct tax-id text: ``_tax_ok`` when it has one of the two
    accepted masks and valid check digits. NULL text is one row (not ok)."""
    distinct = texts.select(F.col(column).alias("_tax_text")).distinct()
    with_digits = distinct.select("_tax_text", only_digits("_tax_text").alias("_digits"))
    checked = with_tax_id_validity(with_digits, "_digits", "_valid")
    tax = F.col("_tax_text")
    well_masked = tax.rlike(_COMPANY_MASK) | tax.rlike(_PERSON_MASK)
    return checked.select("_tax_text", F.coalesce(well_masked & F.col("_valid"), F.lit(False)).alias("_tax_ok"))


def _tax_id_ok(text: Column) -> Column:
    """Whether a tax-id text has one of the two accepted masks and valid check digits."""
    well_masked = text.rlike(_COMPANY_MASK) | text.rlike(_PERSON_MASK)
    return F.coalesce(well_masked & has_check_digits(only_digits(text)), F.lit(False))


def with_rule_flags(claims: DataFrame) -> DataFrame:
    """Claim lines plus one boolean column per rule in :data:`CLAIM_RULES`
    (``rule_<name>``: the line breaks it).

    Every line is judged where it is read, so none is shuffled. The flags are
    generated as one list item, which keeps the check-digit arithmetic from
    being repeated in each filter on a flag."""
    issued = issue_time("dataEmissao")
    gross, net = money("valorDocumento"), money("valorLiquido")
    glosa = F.coalesce(money("valorGlosa"), F.lit(0))
    flags = {
        "receipt_id": F.col("idDocumento").isNull() | (F.col("idDocumento") == 0),
        "tax_id": ~_tax_id_ok(F.col("cnpjCPF")),
        "issue_time": issued.isNull(),
        "net_amount": ~net.eqNullSafe(gross - glosa),
        "negative_gross": F.coalesce(F.col("valorDocumento") < 0, F.lit(False)),
        "issue_after_accrual": F.coalesce(issued >= next_month_start("ano", "mes"), F.lit(False)),
    }
    judged = claims.select("*", F.explode(F.array(F.struct(*[flags[r].alias(r) for r in CLAIM_RULES]))).alias("_broken"))
    return judged.select(*claims.columns, *[F.col(f"_broken.{r}").alias(f"rule_{r}") for r in CLAIM_RULES])


def claim_rule_violations(claims: DataFrame) -> DataFrame:
    """Number of claim lines breaking each rule, all rules listed (one pass)."""
    flagged = with_rule_flags(claims)
    counts = flagged.agg(*[F.count_if(F.col(f"rule_{r}")).alias(r) for r in CLAIM_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in CLAIM_RULES)
    return counts.selectExpr(f"stack({len(CLAIM_RULES)}, {pairs}) as (rule, failing_lines)")


def rule_counts_from_failing(failing: DataFrame) -> DataFrame:
    """Per-rule counts from :func:`failing_claim_lines` output: every line
    breaking a rule is there with its list of rules, so the counts need not
    look at the other lines again."""
    counts = failing.agg(*[F.count_if(F.array_contains("broken_rules", r)).alias(r) for r in CLAIM_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in CLAIM_RULES)
    return counts.selectExpr(f"stack({len(CLAIM_RULES)}, {pairs}) as (rule, failing_lines)")


def failing_claim_lines(claims: DataFrame) -> DataFrame:
    """Claim lines that break at least one rule, with the list of rules."""
    flagged = with_rule_flags(claims)
    rules = F.array_compact(F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in CLAIM_RULES]))
    return flagged.select(*claims.columns, rules.alias("broken_rules")).where(F.size("broken_rules") > 0)


# Parsing the check log's messages.
def parse_check_log(log: DataFrame) -> DataFrame:
    """Check-log rows with ``passed``, ``table_name`` and ``count`` parsed
    from the message."""
    msg = F.col("log_message")
    return log.select(
        "check_type",
        "log_message",
        "log_time",
        msg.startswith(SUCCEEDED).alias("passed"),
        F.regexp_extract(msg, r"^[^.]*\. (\S+)", 1).alias("table_name"),
        F.regexp_extract(msg, r" with ([0-9]+)", 1).try_cast("bigint").alias("count"),
    )


def latest_checks(log: DataFrame) -> DataFrame:
    """The latest logged result of each check on each table."""
    p = parse_check_log(log)
    latest = p.groupBy("table_name", "check_type").agg(
        F.max_by(F.struct("passed", "count", "log_time"), "log_time").alias("r")
    )
    return latest.select("table_name", "check_type", "r.passed", "r.count", "r.log_time")


def check_runs(log: DataFrame, checks_per_run: int = 8) -> DataFrame:
    """One row per refresh run (calendar date of ``log_time``): rows logged,
    distinct checks, failed checks, missing checks and the time window."""
    p = parse_check_log(log)
    return p.groupBy(F.to_date("log_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("logged_rows"),
        F.count_distinct("check_type", "table_name").alias("distinct_checks"),
        F.count_distinct(F.when(~F.col("passed"), F.col("check_type")), F.col("table_name")).alias("failed_checks"),
        (F.lit(checks_per_run) - F.count_distinct("check_type", "table_name")).cast("bigint").alias("missing_checks"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
