"""SQL questions over the stored tables."""

import os

from spendlake.plans import lake_jobs, questions, reports


def test_top_spender_by_sql_equals_the_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    questions.spend_against_peers(spark, folder)
    facts, deputies = lake_jobs.fact(spark, folder), lake_jobs.deputies(spark, folder)
    for year in (2016, 2017, 2022):
        found = spark.sql("SELECT * FROM top_spender_of(:year)", {"year": year}).collect()
        assert found == reports.top_spenders(facts, deputies, year).collect() and len(found) == 1


def test_the_year_reaches_the_scan(spark, data_root):
    found = questions.spend_against_peers(spark, os.path.join(data_root, "sf0.001"), 2019)
    plan = found._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "= 2019)" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
