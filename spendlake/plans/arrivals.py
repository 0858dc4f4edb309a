"""Projection of claims still to arrive, and invoice numbers that run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.parsing import money
from spendlake.functions.taxid import only_digits
from spendlake.operators.star import not_sentinel
from spendlake.plans.lake_jobs import claims


def late_claims_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend of each accrual month as reported and as expected once all its
    claims are in. A month grows at each age as earlier months did at that age."""
    lines = not_sentinel(claims(spark, folder))
    loaded = F.year("loaded_at") * 12 + F.month("loaded_at")
    by_arrival = lines.groupBy("ano", "mes", loaded.alias("loaded")).agg(F.sum(money("valorLiquido")).alias("net"))
    latest = by_arrival.agg(F.max("loaded")).first()[0] or 0
    month = F.col("ano") * 12 + F.col("mes")
    by_age = by_arrival.groupBy(month.alias("m"), F.greatest(F.lit(0), F.col("loaded") - month).alias("age")).agg(F.sum("net").alias("net"))
    # From here on there is a row for each month and age, however many claims there are.
    ages = by_age.select("m").distinct().select("m", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), latest - F.col("m")))).alias("age"))
    in_order = Window.partitionBy("m").orderBy("age")
    so_far = ages.join(by_age, ["m", "age"], "left").select("m", "age", F.coalesce(F.sum("net").over(in_order), F.lit(0)).alias("total"))
    pairs = so_far.withColumn("next", F.lead("total").over(in_order)).where("next IS NOT NULL")
    sums = pairs.groupBy("age").agg(F.sum("total").alias("total"), F.sum("next").alias("next"))
    growth = F.when((F.col("total") > 0) & (F.col("next") > 0), F.col("next").cast("double") / F.col("total").cast("double")).otherwise(1.0)
    to_come = sums.select("age", F.product(growth).over(Window.orderBy(F.col("age").desc())).alias("factor"))
    reported = by_arrival.groupBy("ano", "mes").agg(F.sum("net").cast("decimal(28,2)").alias("reported_net"))
    reported = reported.withColumn("age", F.greatest(F.lit(0), latest - month))
    expected = F.col("reported_net").cast("double") * F.coalesce("factor", F.lit(1.0))
    return reported.join(to_come, "age", "left").select("ano", "mes", "reported_net", expected.alias("expected_net"))


LATE_CLAIMS_PROJECTION_SQL = """
WITH l AS (
  SELECT ano, mes, ano * 12 + mes AS m, year(loaded_at) * 12 + month(loaded_at) AS t,
         CAST(round(CAST(valorLiquido AS DECIMAL(28,6)), 2) AS DECIMAL(18,2)) AS net
  FROM claim_records WHERE idDocumento <> 0),
g AS (SELECT range AS a FROM range(0, 400)),
c AS (
  SELECT m.m, g.a, coalesce((SELECT sum(net) FROM (SELECT m, greatest(t - m, 0) AS age, sum(net) AS net FROM l GROUP BY ALL) x
                             WHERE x.m = m.m AND x.age <= g.a), 0) AS v
  FROM (SELECT DISTINCT m FROM l) m, g),
r AS (
  SELECT c.a, CASE WHEN sum(c.v) > 0 AND sum(n.v) > 0 THEN CAST(sum(n.v) AS DOUBLE) / CAST(sum(c.v) AS DOUBLE) ELSE 1 END AS g
  FROM c JOIN c n ON n.m = c.m AND n.a = c.a + 1
  WHERE c.m + c.a + 1 <= (SELECT max(t) FROM l) GROUP BY c.a)
SELECT ano, mes, CAST(sum(net) AS DECIMAL(28,2)) AS reported_net,
       CAST(sum(net) AS DOUBLE) * coalesce((SELECT product(g) FROM r WHERE a >= greatest(0, (SELECT max(t) FROM l) - any_value(l.m))), 1) AS expected_net
FROM l GROUP BY ano, mes
"""


def consecutive_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Per deputy and supplier with several invoice numbers: how many there
    are, and the longest unbroken run of them with its first number and net.
    A supplier whose numbers run on has few other customers."""
    number = F.regexp_replace("numero", "[^0-9]", "")
    lines = not_sentinel(claims(spark, folder)).select(
        "numeroDeputadoID",
        only_digits("cnpjCPF").alias("supplier_tax_id"),
        F.when(F.length(number).between(1, 18), number).cast("bigint").alias("invoice"),
        money("valorLiquido").alias("net"),
    )
    pair = ("numeroDeputadoID", "supplier_tax_id")
    usable = lines.where(F.length("supplier_tax_id").isin(11, 14) & F.col("invoice").isNotNull())
    invoices = usable.groupBy(*pair, "invoice").agg(F.sum("net").alias("net"))
    # Within a run, number and rank grow alike.
    run = F.col("invoice") - F.row_number().over(Window.partitionBy(*pair).orderBy("invoice"))
    runs = invoices.withColumn("run", run).groupBy(*pair, "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("invoice").alias("start"), F.sum("net").alias("net")
    )
    longest = F.max(F.struct("n", (-F.col("start")).alias("before"), "net"))
    found = runs.groupBy(*pair).agg(F.sum("n").alias("invoices"), longest.alias("longest"))
    return found.where("invoices > 1").select(
        *pair,
        "invoices",
        F.col("longest.n").alias("longest_run"),
        (-F.col("longest.before")).alias("run_start"),
        F.col("longest.net").cast("decimal(28,2)").alias("run_net"),
    )


CONSECUTIVE_INVOICES_SQL = r"""
WITH l AS (
  SELECT numeroDeputadoID, regexp_replace(cnpjCPF, '[^0-9]', '', 'g') AS supplier_tax_id,
         regexp_replace(numero, '[^0-9]', '', 'g') AS d,
         CAST(round(CAST(valorLiquido AS DECIMAL(28,6)), 2) AS DECIMAL(18,2)) AS net
  FROM claim_records WHERE idDocumento <> 0),
i AS (
  SELECT numeroDeputadoID, supplier_tax_id, CAST(d AS BIGINT) AS n, sum(net) AS net FROM l
  WHERE length(supplier_tax_id) IN (11, 14) AND length(d) BETWEEN 1 AND 18 GROUP BY ALL),
r AS (
  SELECT *, n - row_number() OVER (PARTITION BY numeroDeputadoID, supplier_tax_id ORDER BY n) AS run FROM i),
s AS (
  SELECT numeroDeputadoID, supplier_tax_id, count(*) AS c, min(n) AS start, sum(net) AS net FROM r
  GROUP BY numeroDeputadoID, supplier_tax_id, run),
o AS (
  SELECT *, sum(c) OVER p AS invoices, row_number() OVER (p ORDER BY c DESC, start) AS place FROM s
  WINDOW p AS (PARTITION BY numeroDeputadoID, supplier_tax_id))
SELECT numeroDeputadoID, supplier_tax_id, CAST(invoices AS BIGINT) AS invoices, c AS longest_run, start AS run_start,
       CAST(net AS DECIMAL(28,2)) AS run_net
FROM o WHERE place = 1 AND invoices > 1
"""
