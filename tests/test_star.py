import golden
from pyspark.sql import functions as F

from spendlake.operators import ingest, star
from spendlake.plans.reports import top_spenders


def test_expense_fact_golden(spark):
    rows = {tuple(r) for r in star.expense_fact(golden.claims(spark)).collect()}
    assert rows == golden.EXPECTED_FACT


def test_fact_net_total_equals_non_sentinel_claims(spark):
    claims = golden.claims(spark)
    fact_total = star.expense_fact(claims).agg(F.sum("net_amount")).first()[0]
    line_total = star.not_sentinel(claims).agg(F.sum(F.col("valorLiquido").cast("decimal(18,2)"))).first()[0]
    assert fact_total == line_total


def test_deputy_dim_golden(spark):
    assert {tuple(r) for r in star.deputy_dim(golden.claims(spark)).collect()} == golden.EXPECTED_DEPUTY


def test_time_dim_golden(spark):
    rows = sorted((tuple(r) for r in star.time_dim(golden.claims(spark)).collect()), key=repr)
    assert rows == golden.EXPECTED_TIME


def test_company_dim_golden(spark):
    companies = ingest.companies(golden.register(spark))
    forms = ingest.legal_forms(golden.legal_forms(spark))
    rows = {tuple(r) for r in star.company_dim(companies, forms).collect()}
    assert rows == golden.EXPECTED_COMPANY


def test_register_capitals(spark):
    capitals = [r[0] for r in ingest.companies(golden.register(spark)).select("capitalSocial").collect()]
    assert capitals == [1000.5, 0.0, 2000.0, None, None]


def test_top_two_spenders_count_doubled_deputy_rows(spark):
    claims = golden.claims(spark)
    rows = [tuple(r) for r in top_spenders(star.expense_fact(claims), star.deputy_dim(claims), 2017, k=2).collect()]
    assert [(n, p, str(v)) for n, p, v in rows] == [("BRUNO", "PB", "200.00"), ("ANA", "PA", "165.00")]


def test_top_spender_ties_go_to_smaller_name(spark):
    claims = golden.claims(spark)
    fact = star.expense_fact(claims).where(F.col("receipt_id") == 103)
    deputies = spark.createDataFrame(
        [(2, None, "ZED", "PB", "RJ", 2015), (2, None, "AMY", "PB", "RJ", 2011)],
        "deputy_id long, person_id long, deputy_name string, deputy_party string, deputy_state string, legislature_year int",
    )
    assert top_spenders(fact, deputies, 2017).first()["deputy_name"] == "AMY"


def test_year_filter_reaches_the_scan(spark, workdir):
    golden.claims(spark).write.parquet(f"{workdir}/claims")
    lines = spark.read.parquet(f"{workdir}/claims")
    plan = golden.plan_text(star.expense_fact(lines).where(F.col("accrual_year") == 2017))
    assert "EqualTo(ano,2017)" in plan


def test_one_root_with_two_names_gives_two_company_rows(spark):
    rows = [("12345678", "ALFA LTDA", "2062", "", "", "", "", "s0"), ("12345678", "ALFA S.A.", "2062", "", "", "", "", "s1")]
    register = spark.createDataFrame(rows, golden.REGISTER_SCHEMA)
    companies = star.company_dim(ingest.companies(register), ingest.legal_forms(golden.legal_forms(spark)))
    assert sorted(r.company_name for r in companies.where("company_id = 'J012345678'").collect()) == ["ALFA LTDA", "ALFA S.A."]
