"""Approximate answers and samples for dashboards and audits.

- distinct suppliers per deputy-year, counted exactly through distinct
  triples (a sketch's small-count error would break its stated bound);
- amount percentiles per category with Spark's quantile summaries;
- heavy-hitter suppliers from exact per-supplier counts (the partial
  aggregate is one counter per supplier per task, far smaller than the
  lines) against the global line count;
- a stratified random sample with per-category inclusion probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.keys import supplier_key
from spendlake.functions.text import category
from spendlake.operators.star import not_sentinel
from spendlake.plans import sqltext as sql
from spendlake.plans.lake_jobs import claims

def approx_distinct_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct suppliers per deputy and year.

    Counted exactly with a two-level aggregation: the first level keeps one
    row per (deputy, year, supplier), combined map-side, so the shuffle
    carries distinct triples rather than lines, and the second counts them.
    That costs about what a HyperLogLog sketch costs here, and a sketch
    misses small counts by whole units (register collisions), which a 5%
    relative bound does not allow below twenty suppliers."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("cnpjCPF").isNotNull())
    triples = lines.select("numeroDeputadoID", "ano", supplier_key("cnpjCPF").alias("_supplier")).distinct()
    return triples.groupBy("numeroDeputadoID", "ano").agg(F.count(F.lit(1)).alias("suppliers_approx"))


QUANTILE_ACCURACY = 10_000


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of gross amounts per category; the
    rank error is at most ``lines / accuracy``."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("valorDocumento").isNotNull())
    agg = lines.groupBy(category("descricao").alias("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("valorDocumento", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


HEAVY_SHARE = 0.01


def heavy_hitter_suppliers(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Suppliers on at least ``share`` of all lines with a supplier tax id."""
    lines = claims(spark, folder).where(F.col("cnpjCPF").isNotNull())
    counts = lines.groupBy(supplier_key("cnpjCPF").alias("supplier_id")).agg(F.count(F.lit(1)).alias("lines_approx"))
    total = lines.count()
    return counts.where(F.col("lines_approx") >= F.lit(share * total))


SAMPLE_RATE = 0.01
SMALL_CATEGORY_LINES = 500
SMALL_CATEGORY_PICKS = 5


def stratified_sample(lines: DataFrame, stratum: str, seed: int, rate: float = SAMPLE_RATE) -> DataFrame:
    """Each line picked with probability ``rate`` by a hash of the seed, the line
    and the number of its copy, so a seed always gives the same sample; strata with
    fewer than :data:`SMALL_CATEGORY_LINES` lines use ``min(1, 5 / size)``
    so small categories are still seen. Stratum sizes are aggregated and
    joined back, so no stratum is gathered in one task."""
    sizes = lines.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = copies.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    # NULLs are skipped by the hash, so their places are hashed too.
    draw = F.xxhash64(F.lit(seed), "_copy", *lines.columns, *[F.isnull(c) for c in lines.columns])
    p = F.when(F.col("_size") < SMALL_CATEGORY_LINES, F.least(F.lit(1.0), F.lit(float(SMALL_CATEGORY_PICKS)) / F.col("_size"))).otherwise(
        F.lit(rate)
    )
    return joined.where(F.shiftrightunsigned(draw, 11) * F.lit(2.0**-53) < p).select(*lines.columns)


AUDIT_SEED = 20240101


def audit_sample(spark: SparkSession, folder: str, seed: int = AUDIT_SEED) -> DataFrame:
    """About one percent of the claim lines of each category, more from small categories, for receipt review."""
    lines = not_sentinel(claims(spark, folder)).select(
        "idDocumento", "numeroDeputadoID", category("descricao").alias("category"), "valorDocumento", "source_file", "loaded_at"
    )
    return stratified_sample(lines, "category", seed)


# Heavy hitters are computed exactly, so SQL (DuckDB) states their result.
HEAVY_HITTER_SUPPLIERS_SQL = f"""
WITH c AS (SELECT {sql.supplier_key('cnpjCPF')} AS supplier_id, count(*) AS lines_approx
           FROM claim_records WHERE cnpjCPF IS NOT NULL GROUP BY 1)
SELECT supplier_id, lines_approx FROM c
WHERE lines_approx >= {HEAVY_SHARE} * (SELECT count(*) FROM claim_records WHERE cnpjCPF IS NOT NULL)
"""

# Distinct suppliers are counted exactly, so SQL (DuckDB) states the result.
APPROX_DISTINCT_SUPPLIERS_SQL = f"""
SELECT numeroDeputadoID, ano, count(DISTINCT {sql.supplier_key('cnpjCPF')}) AS suppliers_approx
FROM claim_records WHERE {sql.NON_SENTINEL} AND cnpjCPF IS NOT NULL
GROUP BY numeroDeputadoID, ano
"""
