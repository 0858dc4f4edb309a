"""Every job with a SQL statement of its result returns the same rows as
DuckDB running that statement over the same staged tables."""

import os

import pytest
from oracle_support import duckdb_rows, normalized

from spendlake.plans import arrivals, audits, history, lake_jobs, questions, reports, sketches, suppliers, worklist

CASES = {
    "spend_against_peers": (questions.spend_against_peers, questions.SPEND_AGAINST_PEERS_SQL),
    "expense_party_at_issue": (history.expense_party_at_issue, history.EXPENSE_PARTY_AT_ISSUE_SQL),
    "late_claims_projection": (arrivals.late_claims_projection, arrivals.LATE_CLAIMS_PROJECTION_SQL),
    "consecutive_invoices": (arrivals.consecutive_invoices, arrivals.CONSECUTIVE_INVOICES_SQL),
    "ingest_companies": (lake_jobs.ingest_companies, lake_jobs.INGEST_COMPANIES_SQL),
    "ingest_claims": (lake_jobs.ingest_claims, lake_jobs.INGEST_CLAIMS_SQL),
    "ingest_legal_forms": (lake_jobs.ingest_legal_forms, lake_jobs.INGEST_LEGAL_FORMS_SQL),
    "company_dim": (lake_jobs.company_dim, lake_jobs.COMPANY_DIM_SQL),
    "expense_with_company": (suppliers.expense_with_company, suppliers.EXPENSE_WITH_COMPANY_SQL),
    "spend_by_legal_form": (suppliers.spend_by_legal_form, suppliers.SPEND_BY_LEGAL_FORM_SQL),
    "quarantine_claim_files": (lake_jobs.quarantine_claim_files, lake_jobs.QUARANTINE_CLAIM_FILES_SQL),
    "expense_fact": (lake_jobs.expense_fact, lake_jobs.EXPENSE_FACT_SQL),
    "deputy_dim": (lake_jobs.deputy_dim, lake_jobs.DEPUTY_DIM_SQL),
    "time_dim": (lake_jobs.time_dim, lake_jobs.TIME_DIM_SQL),
    "load_claim_year": (lake_jobs.load_claim_year, lake_jobs.LOAD_CLAIM_YEAR_SQL),
    "check_unique_keys": (lake_jobs.check_unique_keys, lake_jobs.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (lake_jobs.check_foreign_keys, lake_jobs.CHECK_FOREIGN_KEYS_SQL),
    "claim_rule_violations": (lake_jobs.claim_rule_violations, lake_jobs.CLAIM_RULE_VIOLATIONS_SQL),
    "check_log_latest": (lake_jobs.check_log_latest, lake_jobs.CHECK_LOG_LATEST_SQL),
    "check_log_runs": (lake_jobs.check_log_runs, lake_jobs.CHECK_LOG_RUNS_SQL),
    "top_spender": (reports.top_spender, reports.TOP_SPENDER_SQL),
    "spend_by_party_year": (reports.spend_by_party_year, reports.SPEND_BY_PARTY_YEAR_SQL),
    "spend_by_state_year": (reports.spend_by_state_year, reports.SPEND_BY_STATE_YEAR_SQL),
    "spend_by_category_year": (reports.spend_by_category_year, reports.SPEND_BY_CATEGORY_YEAR_SQL),
    "monthly_spend_by_deputy": (reports.monthly_spend_by_deputy, reports.MONTHLY_SPEND_BY_DEPUTY_SQL),
    "top_spenders_by_year": (reports.top_spenders_by_year, reports.TOP_SPENDERS_BY_YEAR_SQL),
    "deputy_rank_in_state": (reports.deputy_rank_in_state, reports.DEPUTY_RANK_IN_STATE_SQL),
    "deputy_running_total": (reports.deputy_running_total, reports.DEPUTY_RUNNING_TOTAL_SQL),
    "category_year_pivot": (reports.category_year_pivot, reports.CATEGORY_YEAR_PIVOT_SQL),
    "spend_rollup_state_party": (reports.spend_rollup_state_party, reports.SPEND_ROLLUP_STATE_PARTY_SQL),
    "weekday_spend": (reports.weekday_spend, reports.WEEKDAY_SPEND_SQL),
    "sentinel_claims": (reports.sentinel_claims, reports.SENTINEL_CLAIMS_SQL),
    "deputies_without_facts": (reports.deputies_without_facts, reports.DEPUTIES_WITHOUT_FACTS_SQL),
    "source_file_inventory": (reports.source_file_inventory, reports.SOURCE_FILE_INVENTORY_SQL),
    "deputy_year_profile": (reports.deputy_year_profile, reports.DEPUTY_YEAR_PROFILE_SQL),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "issue_accrual_gap": (reports.issue_accrual_gap, reports.ISSUE_ACCRUAL_GAP_SQL),
    "party_switchers": (reports.party_switchers, reports.PARTY_SWITCHERS_SQL),
    "deputy_party_history": (history.deputy_party_history, history.DEPUTY_PARTY_HISTORY_SQL),
    "repeated_claim_lines": (reports.repeated_claim_lines, reports.REPEATED_CLAIM_LINES_SQL),
    "receipt_split_lines": (reports.receipt_split_lines, reports.RECEIPT_SPLIT_LINES_SQL),
    "weekend_meal_claims": (audits.weekend_meal_claims, audits.WEEKEND_MEAL_CLAIMS_SQL),
    "round_amount_share": (audits.round_amount_share, audits.ROUND_AMOUNT_SHARE_SQL),
    "benford_first_digit": (audits.benford_first_digit, audits.BENFORD_FIRST_DIGIT_SQL),
    "amount_outliers": (audits.amount_outliers, audits.AMOUNT_OUTLIERS_SQL),
    "air_routes": (audits.air_routes, audits.AIR_ROUTES_SQL),
    "third_party_passengers": (audits.third_party_passengers, audits.THIRD_PARTY_PASSENGERS_SQL),
    "near_duplicate_claims": (audits.near_duplicate_claims, audits.NEAR_DUPLICATE_CLAIMS_SQL),
    "tax_id_check_digits": (audits.tax_id_check_digits, audits.TAX_ID_CHECK_DIGITS_SQL),
    "supplier_keys": (audits.supplier_keys, audits.SUPPLIER_KEYS_SQL),
    "top_suppliers_by_year": (suppliers.top_suppliers_by_year, suppliers.TOP_SUPPLIERS_BY_YEAR_SQL),
    "supplier_concentration": (suppliers.supplier_concentration, suppliers.SUPPLIER_CONCENTRATION_SQL),
    "shared_suppliers": (suppliers.shared_suppliers, suppliers.SHARED_SUPPLIERS_SQL),
    "person_supplier_spend": (suppliers.person_supplier_spend, suppliers.PERSON_SUPPLIER_SPEND_SQL),
    "unregistered_suppliers": (suppliers.unregistered_suppliers, suppliers.UNREGISTERED_SUPPLIERS_SQL),
    "supplier_capital_ratio": (suppliers.supplier_capital_ratio, suppliers.SUPPLIER_CAPITAL_RATIO_SQL),
    "supplier_name_variants": (suppliers.supplier_name_variants, suppliers.SUPPLIER_NAME_VARIANTS_SQL),
    "register_root_conflicts": (suppliers.register_root_conflicts, suppliers.REGISTER_ROOT_CONFLICTS_SQL),
    "spend_by_company_size": (suppliers.spend_by_company_size, suppliers.SPEND_BY_COMPANY_SIZE_SQL),
    "heavy_hitter_suppliers": (sketches.heavy_hitter_suppliers, sketches.HEAVY_HITTER_SUPPLIERS_SQL),
    "approx_distinct_suppliers": (sketches.approx_distinct_suppliers, sketches.APPROX_DISTINCT_SUPPLIERS_SQL),
    "audit_worklist": (worklist.audit_worklist, worklist.AUDIT_WORKLIST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, text = CASES[name]
    path = os.path.join(data_root, folder)
    assert normalized(job(spark, path).collect()) == normalized(duckdb_rows(path, text))


def test_resume_counts_match_one_clean_run(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got = normalized(lake_jobs.resume_lake_refresh(spark, path).collect())
    assert got == normalized(duckdb_rows(path, lake_jobs.RESUME_LAKE_REFRESH_SQL))


def _decoded(rows, positions):
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            if r[i] is not None:
                r[i] = bytes(r[i]).decode("cp1252")
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_dim_matches_sql_with_decoded_labels(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = _decoded(duckdb_rows(path, lake_jobs.COMPANY_DIM_BYTES_SQL), [2])
    assert normalized(lake_jobs.company_dim(spark, path).collect()) == normalized(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expense_with_company_matches_sql_with_decoded_labels(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = _decoded(duckdb_rows(path, lake_jobs.EXPENSE_WITH_COMPANY_BYTES_SQL), [12])
    assert normalized(suppliers.expense_with_company(spark, path).collect()) == normalized(want)
