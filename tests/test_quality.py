import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import golden

from spendlake.operators import ingest, quality, star

# Made-up check-log rows for the parser.
LOG = [
    ("Row", "Data quality succeeded. tab_expense with 10 records", dt.datetime(2021, 1, 4, 7, 0)),
    ("Null Key", "Data quality check failed. tab_time with 3 null values on primary key full_datetime", dt.datetime(2021, 1, 4, 7, 1)),
    ("Row", "Data quality succeeded. tab_expense with 12 records", dt.datetime(2021, 1, 11, 7, 0)),
    ("Row", "Data quality succeeded. tab_expense with 12 records", dt.datetime(2021, 1, 11, 7, 0)),
]


def test_check_log_latest_and_runs(spark):
    log = spark.createDataFrame(LOG, "check_type string, log_message string, log_time timestamp_ntz")
    latest = {(r.table_name, r.check_type): (r.passed, r["count"]) for r in quality.latest_checks(log).collect()}
    assert latest == {("tab_expense", "Row"): (True, 12), ("tab_time", "Null Key"): (False, 3)}
    runs = {r.run_date: (r.logged_rows, r.distinct_checks, r.failed_checks, r.missing_checks) for r in quality.check_runs(log).collect()}
    assert runs == {dt.date(2021, 1, 4): (2, 2, 1, 6), dt.date(2021, 1, 11): (2, 1, 0, 7)}


def test_unique_and_foreign_keys_on_golden(spark):
    claims = golden.claims(spark)
    fact, deputies, times = star.expense_fact(claims), star.deputy_dim(claims), star.time_dim(claims)
    companies = star.company_dim(ingest.companies(golden.register(spark)), ingest.legal_forms(golden.legal_forms(spark)))
    tables = {"tab_expense": (fact, "receipt_id"), "tab_deputy": (deputies, "deputy_id"), "tab_time": (times, "full_datetime"), "tab_company": (companies, "company_id")}
    unique = {r.table_name: (r.repeated_keys, r.rows_with_repeated_keys, r.passed) for r in quality.unique_key_checks(tables).collect()}
    assert unique == {
        "tab_expense": (1, 2, False),
        "tab_deputy": (1, 2, False),
        "tab_time": (1, 2, False),
        "tab_company": (0, 0, True),
    }
    orphans = {r.check_name: (r.orphan_rows, str(r.orphan_net_amount)) for r in quality.foreign_key_checks(fact, deputies, times, companies).collect()}
    assert orphans == {"deputy": (0, "0.00"), "company": (1, "-20.00"), "time": (0, "0.00")}


def test_claim_rules_against_brute_force(spark):
    rows = [r.asDict() for r in golden.claims(spark).collect()]
    got = {r.rule: r.failing_lines for r in quality.claim_rule_violations(golden.claims(spark)).collect()}
    assert got["receipt_id"] == sum(1 for r in rows if not r["idDocumento"])
    assert got["negative_gross"] == sum(1 for r in rows if r["valorDocumento"] < 0)
    assert got["issue_time"] == sum(1 for r in rows if not r["dataEmissao"])
    def cents(x):
        return None if x is None else Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert got["net_amount"] == sum(
        1 for r in rows if cents(r["valorLiquido"]) != cents(r["valorDocumento"]) - (cents(r["valorGlosa"]) or 0)
    )
    import re

    from test_functions import _valid

    masks = (r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]", r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}/[0-9]{2}  - ")

    def tax_ok(t):
        return t is not None and any(re.fullmatch(m, t) for m in masks) and _valid(re.sub("[^0-9]", "", t))

    assert got["tax_id"] == sum(1 for r in rows if not tax_ok(r["cnpjCPF"]))
    assert got["issue_after_accrual"] == sum(1 for r in rows if r["dataEmissao"] and r["dataEmissao"][:7] > f"{r['ano']}-01")
    failing = quality.failing_claim_lines(golden.claims(spark)).collect()
    assert len(failing) == sum(1 for r in rows if not tax_ok(r["cnpjCPF"]) or not r["idDocumento"] or not r["dataEmissao"])


def test_foreign_key_checks_join_no_claim_lines(spark):
    claims = golden.claims(spark)
    companies = star.company_dim(ingest.companies(golden.register(spark)), ingest.legal_forms(golden.legal_forms(spark)))
    checks = quality.foreign_key_checks(star.expense_fact(claims), star.deputy_dim(claims), star.time_dim(claims), companies)
    assert "LeftAnti" not in golden.plan_text(checks)


def test_rules_are_checked_without_a_shuffle(spark):
    plan = golden.plan_text(quality.failing_claim_lines(golden.claims(spark)))
    assert "Exchange" not in plan and "Join" not in plan
