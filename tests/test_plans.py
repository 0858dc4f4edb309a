"""Plan shapes that matter at scale, read from ``explain``."""

import os

import golden
import pytest

from spendlake.plans import audits, lake_jobs, reports, screening, sketches, suppliers

BATCH_JOBS = [
    lake_jobs.check_foreign_keys,
    lake_jobs.check_unique_keys,
    reports.top_spender,
    reports.spend_by_party_year,
    reports.deputy_rank_in_state,
    reports.deputy_running_total,
    reports.weekday_spend,
    reports.receipt_split_lines,
    audits.amount_outliers,
    audits.air_routes,
    audits.near_duplicate_claims,
    audits.tax_id_check_digits,
    suppliers.expense_with_company,
    suppliers.spend_by_legal_form,
    suppliers.shared_suppliers,
    suppliers.supplier_name_variants,
    sketches.approx_amount_quantiles,
    sketches.audit_sample,
    screening.claim_anomaly_scores,
    screening.supplier_name_matching,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_or_row_python_operators(spark, data_root, job):
    plan = golden.plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("job", [reports.top_spenders_by_year, suppliers.top_suppliers_by_year], ids=lambda j: j.__name__)
def test_top_k_limits_each_partition_before_the_shuffle(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in golden.plan_text(df)


def test_claim_scan_reads_only_needed_columns(spark, data_root):
    plan = golden.plan_text(reports.spend_by_state_year(spark, os.path.join(data_root, "sf0.001")))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("fornecedor" not in line and "trecho" not in line for line in schema)
