"""Spend summaries stored by accrual year, from which any span of years is answered.

:func:`store_year_summaries` keeps one row for each category of a year: the
number of lines, a theta sketch of the suppliers and a KLL sketch of the gross
amounts. A new or corrected year replaces its own rows only.
:func:`span_summary` merges the stored rows, so an answer costs the same
however many claim lines there are.

Both sketches hold everything until they are full, so small categories are
counted exactly. Beyond that the number of suppliers has a standard error of
1.1 percent, and a quantile's rank is off by about 0.1 percent of the lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.keys import supplier_key
from spendlake.functions.text import category
from spendlake.operators.star import not_sentinel
from spendlake.plans.lake_jobs import claims
from spendlake.schemas import TableSpec
from spendlake.sources.storage import read_table, replace_partitions, replace_table, scratch_folder

#: Suppliers that a sketch holds exactly, as a power of two.
SUPPLIER_SKETCH = 13
#: Amounts that a sketch holds exactly.
AMOUNT_SKETCH = 2000
PERCENTILES = (50, 90, 99)

YEAR_SUMMARIES = TableSpec(
    "year_summaries",
    T.StructType(
        [
            T.StructField("category", T.StringType()),
            T.StructField("lines", T.LongType()),
            T.StructField("suppliers", T.BinaryType()),
            T.StructField("amounts", T.BinaryType()),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    partition_by="year",
)


def year_summaries(lines: DataFrame) -> DataFrame:
    """One row per category and accrual year of the claim lines with a real receipt id."""
    return not_sentinel(lines).groupBy(category("descricao").alias("category"), F.col("ano").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_agg(supplier_key("cnpjCPF"), SUPPLIER_SKETCH).alias("suppliers"),
        F.kll_sketch_agg_double("valorDocumento", AMOUNT_SKETCH).alias("amounts"),
    )


def store_year_summaries(spark: SparkSession, lines: DataFrame, root: str, years: Iterable[int] | None = None) -> None:
    """Store the summaries of all years under ``root``, or only those of ``years``
    beside the others, which aren't read or written then."""
    if years is None:
        replace_table(spark, year_summaries(lines), YEAR_SUMMARIES, root)
    else:
        years = list(years)
        replace_partitions(spark, year_summaries(lines.where(F.col("ano").isin(years))), YEAR_SUMMARIES, root, years)


def span_summary(summaries: DataFrame) -> DataFrame:
    """Lines, suppliers and gross amounts of each category in every span of
    the stored years: ``first_year`` to ``last_year``, both included."""
    dated = summaries.withColumn("years", summaries.select(F.collect_set("year")).scalar())
    firsts = dated.withColumn("first_year", F.explode(F.filter("years", lambda y: y <= F.col("year"))))
    spans = firsts.withColumn("last_year", F.explode(F.filter("years", lambda y: y >= F.col("year"))))
    merged = spans.groupBy("category", "first_year", "last_year").agg(
        F.sum("lines").alias("lines"),
        F.theta_sketch_estimate(F.theta_union_agg("suppliers", SUPPLIER_SKETCH)).alias("suppliers_approx"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH).alias("amounts"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("amounts", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES]
    return merged.select("category", "first_year", "last_year", "lines", "suppliers_approx", *quantiles)


def year_span_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every span of years over a folder's claim lines, answered from stored yearly summaries."""
    root = scratch_folder(spark, "summaries")
    store_year_summaries(spark, claims(spark, folder), root)
    return span_summary(read_table(spark, YEAR_SUMMARIES, root))
