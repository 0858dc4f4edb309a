"""One review list of suspicious receipts, with every reason against each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.star import not_sentinel
from spendlake.plans import audits, lake_jobs, suppliers
from spendlake.plans import sqltext as sql


def _reasons(**found: Column) -> Column:
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in found.items()])).alias("reasons")


def audit_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of a deputy that any of six screens points at, with the screens' names and the net amount.

    Facts, claim lines and the screens' own results are stacked and grouped once,
    so a receipt's reasons meet without a join for each screen."""
    pair = ["deputy_id", "receipt_id"]
    no_amount = F.lit(None).cast("decimal(28,2)").alias("net_amount")

    unregistered = suppliers.unregistered_suppliers(spark, folder).select("supplier_id", F.lit(True).alias("unregistered"))
    facts = lake_jobs.fact(spark, folder).join(unregistered, "supplier_id", "left")
    judged_facts = facts.select(*pair, "net_amount", _reasons(unregistered=F.col("unregistered"), weekend_meal=audits.weekend_meal()))

    verdicts = audits.tax_id_check_digits(spark, folder).select("cnpj_cpf", F.coalesce("valid", F.lit(False)).alias("valid"))
    lines = not_sentinel(lake_jobs.claims(spark, folder)).select(
        F.col("numeroDeputadoID").alias("deputy_id"), F.col("idDocumento").alias("receipt_id"), "cnpjCPF", audits.for_another().alias("other")
    )
    checked = lines.distinct().join(verdicts, F.col("cnpjCPF").eqNullSafe(F.col("cnpj_cpf")))
    judged_lines = checked.select(*pair, no_amount, _reasons(tax_id=~F.col("valid"), other_passenger=F.col("other")))

    near = audits.near_duplicate_claims(spark, folder).select("deputy_id", F.explode(F.array("receipt_id_a", "receipt_id_b")).alias("receipt_id"))
    outliers = audits.amount_outliers(spark, folder).select(F.col("numeroDeputadoID").alias("deputy_id"), F.col("idDocumento").alias("receipt_id"))
    named = [df.select(*pair, no_amount, F.array(F.lit(name)).alias("reasons")) for name, df in (("near_duplicate", near), ("outlier", outliers))]

    every = judged_facts.unionByName(judged_lines).unionByName(named[0]).unionByName(named[1])
    grouped = every.groupBy(*pair).agg(F.array_distinct(F.flatten(F.collect_set("reasons"))).alias("found"), F.sum("net_amount").alias("net_amount"))
    reasons = F.array_join(F.array_sort("found"), ",").alias("reasons")
    return grouped.where(F.size("found") > 0).select(*pair, reasons, F.col("net_amount").cast("decimal(28,2)").alias("net_amount"))


# The same list in SQL (DuckDB) over the staged tables.
AUDIT_WORKLIST_SQL = f"""
WITH f AS ({lake_jobs.EXPENSE_FACT_SQL}),
     l AS (SELECT * FROM claim_records WHERE {sql.NON_SENTINEL}),
     near AS ({audits.NEAR_DUPLICATE_CLAIMS_SQL}),
     r AS (SELECT deputy_id, receipt_id_a AS receipt_id, 'near_duplicate' AS reason FROM near
           UNION SELECT deputy_id, receipt_id_b, 'near_duplicate' FROM near
           UNION SELECT numeroDeputadoID, idDocumento, 'outlier' FROM ({audits.AMOUNT_OUTLIERS_SQL})
           UNION SELECT numeroDeputadoID, idDocumento, 'tax_id'
                 FROM l JOIN ({audits.TAX_ID_CHECK_DIGITS_SQL}) t ON l.cnpjCPF IS NOT DISTINCT FROM t.cnpj_cpf WHERE t.valid IS NOT TRUE
           UNION SELECT deputy_id, receipt_id, 'unregistered' FROM f
                 WHERE supplier_id IN (SELECT supplier_id FROM ({suppliers.UNREGISTERED_SUPPLIERS_SQL}))
           UNION SELECT deputy_id, receipt_id, 'weekend_meal' FROM f
                 WHERE {sql.category('expense_description')} = '{audits.MEAL_CATEGORY}' AND isodow(receipt_time) IN (6, 7)
           UNION SELECT numeroDeputadoID, idDocumento, 'other_passenger' FROM l
                 WHERE passageiro IS NOT NULL AND {sql.collapse_blanks('passageiro')} IS DISTINCT FROM {sql.collapse_blanks('nomeParlamentar')}),
     n AS (SELECT deputy_id, receipt_id, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount FROM f GROUP BY ALL)
SELECT deputy_id, receipt_id, string_agg(reason, ',' ORDER BY reason) AS reasons, any_value(net_amount) AS net_amount
FROM r JOIN n USING (deputy_id, receipt_id) GROUP BY deputy_id, receipt_id
"""
