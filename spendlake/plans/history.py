"""Slowly changing deputy-party history, kept up to date by merging loads.

The stored state is the number of lines per load, deputy, month and party, in
hash buckets of deputies. A merge adds a load's counts to the buckets it
touches, recomputes the party periods of those deputies (closing a period
when a month's party changes and opening the next one) and swaps the touched
bucket partitions of both tables in; other buckets are not rewritten.
Merging loads in any split gives the same history as one computation over
all lines. A load that is merged again, say after a failure between the two
swaps, replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.plans.lake_jobs import EXPENSE_FACT_SQL, claims, fact
from spendlake.plans.reports import party_month_counts, party_periods, periods_from_counts
from spendlake.schemas import TableSpec
from spendlake.sources.storage import path_exists, read_table, replace_partitions, scratch_folder

BUCKETS = 16

PARTY_COUNTS = TableSpec(
    "party_month_counts",
    T.StructType(
        [
            T.StructField("numeroDeputadoID", T.LongType()),
            T.StructField("m", T.IntegerType()),
            T.StructField("siglaPartido", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("load_id", T.StringType()),
            T.StructField("bucket", T.IntegerType()),
        ]
    ),
    partition_by="bucket",
)
PARTY_HISTORY = TableSpec(
    "deputy_party_history",
    T.StructType(
        [
            T.StructField("numeroDeputadoID", T.LongType()),
            T.StructField("siglaPartido", T.StringType()),
            T.StructField("valid_from", T.StringType()),
            T.StructField("valid_to", T.StringType()),
            T.StructField("is_current", T.BooleanType()),
            T.StructField("bucket", T.IntegerType()),
        ]
    ),
    partition_by="bucket",
)
HISTORY_COLUMNS = ("numeroDeputadoID", "siglaPartido", "valid_from", "valid_to", "is_current")


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("numeroDeputadoID"), F.lit(buckets)).cast("int").alias("bucket")


def merge_party_history(spark: SparkSession, lines: DataFrame, root: str, load_id: str, buckets: int = BUCKETS) -> None:
    """Merge one load of claim lines into the stored history under ``root``.
    ``load_id`` names the load: the same lines merged under it again count once."""
    new = party_month_counts(lines).select("*", F.lit(load_id).alias("load_id"), _bucket(buckets)).persist()
    try:
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = new
        if path_exists(spark, f"{root}/{PARTY_COUNTS.name}"):
            old = read_table(spark, PARTY_COUNTS, root).where(F.col("bucket").isin(touched))
            merged = old.where(F.col("load_id") != load_id).unionByName(new)
        replace_partitions(spark, merged, PARTY_COUNTS, root, touched)
    finally:
        new.unpersist()
    stored = read_table(spark, PARTY_COUNTS, root).where(F.col("bucket").isin(touched))
    counts = stored.groupBy("numeroDeputadoID", "m", "siglaPartido").agg(F.sum("n").alias("n"))
    periods = periods_from_counts(counts).select("*", _bucket(buckets))
    replace_partitions(spark, periods, PARTY_HISTORY, root, touched)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The party periods held under ``root``."""
    return read_table(spark, PARTY_HISTORY, root).select(*HISTORY_COLUMNS)


def deputy_party_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's staged claim lines into a new history store and
    return the periods it holds."""
    root = scratch_folder(spark, "history")
    merge_party_history(spark, claims(spark, folder), root, load_id="staged")
    return stored_history(spark, root)


def with_parties(expenses: DataFrame, history: DataFrame) -> DataFrame:
    """Each expense once, with the party that its deputy had when it was issued and the one of today.

    A period holds until the next one begins. All periods of a deputy are looked up
    as one row, so a deputy with several never doubles an expense."""
    period = F.struct("valid_from", "siglaPartido")
    periods = history.groupBy(F.col("numeroDeputadoID").alias("deputy_id")).agg(
        F.array_sort(F.collect_list(period)).alias("periods"), F.max(F.when(F.col("is_current"), F.col("siglaPartido"))).alias("current_party")
    )
    month = F.date_format("receipt_time", "yyyy-MM")
    begun = F.filter("periods", lambda p: p["valid_from"] <= month)
    found = expenses.join(periods, "deputy_id", "left")
    return found.select(*[expenses[c] for c in expenses.columns], F.try_element_at(begun, F.lit(-1))["siglaPartido"].alias("party_at_issue"), "current_party")


def expense_party_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's expenses with their deputies' parties, then and now."""
    return with_parties(fact(spark, folder), party_periods(claims(spark, folder)))


# What the history holds, stated in SQL (DuckDB) over the staged tables.
DEPUTY_PARTY_HISTORY_SQL = """
WITH per AS (SELECT numeroDeputadoID, ano * 12 + mes AS m, siglaPartido, count(*) AS n
             FROM claim_records WHERE siglaPartido IS NOT NULL GROUP BY ALL),
     monthly AS (SELECT numeroDeputadoID, m, arg_min_null(siglaPartido, (-n, siglaPartido)) AS siglaPartido FROM per GROUP BY ALL),
     flagged AS (SELECT *, CASE WHEN lag(siglaPartido) OVER (PARTITION BY numeroDeputadoID ORDER BY m) = siglaPartido
                               THEN 0 ELSE 1 END AS changed FROM monthly),
     numbered AS (SELECT *, sum(changed) OVER (PARTITION BY numeroDeputadoID ORDER BY m) AS period FROM flagged),
     periods AS (SELECT numeroDeputadoID, period, any_value(siglaPartido) AS siglaPartido, min(m) AS m0, max(m) AS m1
                 FROM numbered GROUP BY ALL)
SELECT numeroDeputadoID, siglaPartido,
       printf('%04d-%02d', (m0 - 1) // 12, (m0 - 1) % 12 + 1) AS valid_from,
       printf('%04d-%02d', (m1 - 1) // 12, (m1 - 1) % 12 + 1) AS valid_to,
       m1 = max(m1) OVER (PARTITION BY numeroDeputadoID) AS is_current
FROM periods
"""

# Expenses with parties, stated in SQL (DuckDB) over the staged tables.
EXPENSE_PARTY_AT_ISSUE_SQL = f"""
WITH expenses AS ({EXPENSE_FACT_SQL}), history AS ({DEPUTY_PARTY_HISTORY_SQL})
SELECT e.*,
       (SELECT arg_max(h.siglaPartido, h.valid_from) FROM history h
        WHERE h.numeroDeputadoID = e.deputy_id AND h.valid_from <= strftime(e.receipt_time, '%Y-%m')) AS party_at_issue,
       (SELECT max(h.siglaPartido) FROM history h WHERE h.numeroDeputadoID = e.deputy_id AND h.is_current) AS current_party
FROM expenses e
"""
