"""Spend reports over the claims and the star schema.

Every report is a DataFrame plan: aggregations run partial-then-final (a
map-side combine before the shuffle), so a hot key such as one airline's tax
id or one party costs no more than its share. Top-k reports filter a rank
window by a constant, which Spark turns into a per-partition group limit
ahead of the shuffle.

Amounts of claim lines are rounded half up to cents per line before they are
summed, as the fact does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import supplier_key
from spendlake.functions.parsing import money, next_month_start
from spendlake.functions.text import category
from spendlake.operators.star import not_sentinel
from spendlake.plans import lake_jobs
from spendlake.plans import sqltext as sql
from spendlake.plans.lake_jobs import claims, deputies, fact, times
from spendlake.schemas import CLAIM_LINE_COLUMNS

def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def _net() -> F.Column:
    return F.sum(money("valorLiquido"))


# The published example query.
def top_spenders(fact_rows: DataFrame, deputy_rows: DataFrame, year: int, k: int = 1) -> DataFrame:
    """Deputy names and parties with the highest net spend in ``year``.

    Facts join the deputy dimension on ``deputy_id``, so a deputy with two
    dimension rows of one name and party counts twice, and two deputies of
    one name and party merge, as in the published query. Ties go to the
    smaller name, then party; NULL totals sort last."""
    f = fact_rows.where(F.col("accrual_year") == year).groupBy("deputy_id").agg(F.sum("net_amount").alias("net_amount"))
    d = deputy_rows.select("deputy_id", "deputy_name", "deputy_party")
    totals = f.join(d, "deputy_id").groupBy("deputy_name", "deputy_party").agg(
        F.sum("net_amount").try_cast("decimal(13,2)").alias("net_amount")
    )
    return totals.orderBy(
        F.desc_nulls_last("net_amount"), F.asc_nulls_last("deputy_name"), F.asc_nulls_last("deputy_party")
    ).limit(k)


def top_spender(spark: SparkSession, folder: str, year: int = 2017, k: int = 1) -> DataFrame:
    """The published example over a folder: top net spender of ``year`` by deputy name and party."""
    return top_spenders(fact(spark, folder), deputies(spark, folder), year, k)


def spend_by_party_year(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend, lines, deputies and receipts per party (as each line carries it) and accrual year."""
    lines = not_sentinel(claims(spark, folder))
    return lines.groupBy("siglaPartido", "ano").agg(
        _net().alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("numeroDeputadoID").alias("deputies"),
        F.count_distinct("idDocumento").alias("receipts"),
    )


def spend_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend, deputies and spend per deputy by state and accrual year."""
    lines = not_sentinel(claims(spark, folder))
    agg = lines.groupBy("siglaUF", "ano").agg(
        _net().alias("net_amount"), F.count_distinct("numeroDeputadoID").alias("deputies")
    )
    return agg.withColumn("net_per_deputy", F.try_divide(F.col("net_amount").cast("double"), F.col("deputies").cast("double")))


def spend_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, disallowed and net spend per merged category spelling and accrual year, with the disallowed share."""
    lines = not_sentinel(claims(spark, folder)).withColumn("category", category("descricao"))
    agg = lines.groupBy("category", "ano").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(money("valorDocumento")).alias("gross_amount"),
        F.sum(money("valorGlosa")).alias("disallowed_amount"),
        _net().alias("net_amount"),
    )
    share = F.when(F.col("gross_amount") != 0, F.col("disallowed_amount").cast("double") / F.col("gross_amount").cast("double"))
    return agg.withColumn("disallowed_share", share)


def monthly_spend(lines: DataFrame) -> DataFrame:
    """Net spend and line count per deputy and accrual month."""
    return not_sentinel(lines).groupBy("numeroDeputadoID", "ano", "mes").agg(
        _net().alias("net_amount"), F.count(F.lit(1)).alias("lines")
    )


def monthly_spend_by_deputy(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend and lines per deputy and accrual month."""
    return monthly_spend(claims(spark, folder))


def top_spenders_by_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` highest net spenders of each accrual year by deputy id, with a deputy name."""
    totals = (
        fact(spark, folder)
        .groupBy("accrual_year", "deputy_id")
        .agg(F.sum("net_amount").alias("net_amount"))
        .where(F.col("net_amount").isNotNull())
    )
    w = Window.partitionBy("accrual_year").orderBy(F.desc("net_amount"), F.asc_nulls_last("deputy_id"))
    top = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = deputies(spark, folder).groupBy("deputy_id").agg(F.min("deputy_name").alias("deputy_name"))
    return top.join(names, "deputy_id", "left").select("accrual_year", "rank", "deputy_id", "deputy_name", "net_amount")


def deputy_rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every deputy-year ranked within its majority state by net spend, with the state's deputy count."""
    lines = not_sentinel(claims(spark, folder))
    per_state = lines.groupBy("numeroDeputadoID", "ano", "siglaUF").agg(
        F.count(F.lit(1)).alias("n"), _net().alias("net")
    )
    # The deputy-year's state is the one on most lines, ties to the smaller code.
    per_deputy = per_state.groupBy("numeroDeputadoID", "ano").agg(
        F.min_by("siglaUF", F.struct(-F.col("n"), F.col("siglaUF").isNull(), F.col("siglaUF"))).alias("siglaUF"),
        F.coalesce(F.sum("net"), _zero()).cast("decimal(28,2)").alias("net_amount"),
    )
    w = Window.partitionBy("siglaUF", "ano")
    return per_deputy.select(
        "numeroDeputadoID",
        "ano",
        "siglaUF",
        "net_amount",
        F.rank().over(w.orderBy(F.desc("net_amount"))).alias("state_rank"),
        F.count(F.lit(1)).over(w).alias("state_deputies"),
    )


def deputy_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net per deputy with the running total of the year and the change from the previous month with lines."""
    monthly = monthly_spend(claims(spark, folder)).select(
        "numeroDeputadoID", "ano", "mes", F.coalesce("net_amount", _zero()).cast("decimal(28,2)").alias("net_amount")
    )
    w = Window.partitionBy("numeroDeputadoID", "ano").orderBy("mes")
    running = F.sum("net_amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    previous = F.lag("net_amount").over(w)
    return monthly.select(
        "numeroDeputadoID",
        "ano",
        "mes",
        "net_amount",
        running.cast("decimal(38,2)").alias("running_net"),
        previous.alias("previous_net"),
        (F.col("net_amount") - previous).alias("change"),
    )


PIVOT_YEARS = tuple(range(2015, 2023))


def category_year_pivot(spark: SparkSession, folder: str, years: tuple[int, ...] = PIVOT_YEARS) -> DataFrame:
    """One row per category with a net-spend column per accrual year."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("ano").isin(*years))
    pivot = lines.groupBy(category("descricao").alias("category")).pivot("ano", list(years)).agg(_net())
    return pivot.select("category", *[F.col(str(y)).alias(f"y{y}") for y in years])


def spend_rollup_state_party(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend by state and party with state subtotals and a grand total."""
    lines = not_sentinel(claims(spark, folder))
    rolled = lines.rollup("siglaUF", "siglaPartido").agg(
        _net().alias("net_amount"), F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "siglaUF", "siglaPartido", "net_amount", "lines")


def weekday_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Facts joined to the time dimension on the issue time, as the star
    model implies; two spellings of one instant count the fact twice."""
    # Summed first, so that a time which very many facts share is one row in the join.
    f = fact(spark, folder).groupBy("receipt_time").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").alias("net_amount"))
    t = times(spark, folder).select("full_datetime", "weekday", "hour").where(F.col("full_datetime").isNotNull())
    joined = f.join(t, f["receipt_time"] == t["full_datetime"], "left")
    return joined.groupBy("weekday", "hour").agg(
        F.sum("fact_rows").alias("fact_rows"), F.sum("net_amount").cast("decimal(28,2)").alias("net_amount")
    )


def sentinel_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, deputies and net spend of the lines the fact leaves out (receipt id 0 or NULL), per year."""
    lines = claims(spark, folder).where(F.col("idDocumento").isNull() | (F.col("idDocumento") == 0))
    kind = F.when(F.col("idDocumento").isNull(), "null").otherwise("zero")
    return lines.groupBy("ano", kind.alias("id_kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("numeroDeputadoID").alias("deputies"), _net().alias("net_amount")
    )


def deputies_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deputy dimension rows whose deputy has no fact row."""
    with_facts = fact(spark, folder).select("deputy_id").where(F.col("deputy_id").isNotNull()).distinct()
    return deputies(spark, folder).join(with_facts, "deputy_id", "left_anti")


def source_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, sentinel lines, years covered, gross total and arrival window."""
    lines = claims(spark, folder)
    sentinel = F.col("idDocumento").isNull() | (F.col("idDocumento") == 0)
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(sentinel).alias("sentinel_lines"),
        F.min("ano").alias("min_ano"),
        F.max("ano").alias("max_ano"),
        F.sum(money("valorDocumento")).alias("gross_amount"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


AIR_TICKET_CATEGORY = "BILHETE AEREO"


def deputy_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per deputy and year: lines, receipts, suppliers, categories, net spend and air-ticket share."""
    lines = not_sentinel(claims(spark, folder)).select(
        "numeroDeputadoID",
        "ano",
        "idDocumento",
        supplier_key("cnpjCPF").alias("supplier_id"),
        category("descricao").alias("category"),
        money("valorLiquido").alias("net"),
    )
    agg = lines.groupBy("numeroDeputadoID", "ano").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("idDocumento").alias("receipts"),
        F.count_distinct("supplier_id").alias("suppliers"),
        F.count_distinct("category").alias("categories"),
        F.sum("net").alias("net_amount"),
        F.coalesce(F.sum(F.when(F.col("category") == AIR_TICKET_CATEGORY, F.col("net"))), _zero()).alias("_air"),
    )
    share = F.when(F.col("net_amount") != 0, F.col("_air").cast("double") / F.col("net_amount").cast("double"))
    return agg.withColumn("air_share", share).drop("_air")


LATE_AFTER_DAYS = 180


def late_arrivals(spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per accrual year: lines, lines arriving more than ``late_after_days`` after their month, and the largest delay."""
    lines = claims(spark, folder)
    month_end = next_month_start("ano", "mes")
    delay = F.floor(F.timestamp_diff("SECOND", month_end, F.col("loaded_at")) / 86400).cast("int")
    with_delay = lines.select("ano", delay.alias("delay_days"))
    agg = with_delay.groupBy("ano").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay_days") > late_after_days).alias("late_lines"),
        F.max("delay_days").alias("max_delay_days"),
    )
    return agg.select(
        "ano", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"), "max_delay_days"
    )


def issue_accrual_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per accrual year: fact rows without an issue time, or issued in an earlier or later year."""
    f = fact(spark, folder)
    y = F.year("receipt_time")
    earlier = y < F.col("accrual_year")
    return f.groupBy("accrual_year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("receipt_time").isNull()).alias("no_time_rows"),
        F.count_if(earlier).alias("earlier_year_rows"),
        F.count_if(y > F.col("accrual_year")).alias("later_year_rows"),
        F.coalesce(F.sum(F.when(earlier, F.col("net_amount"))), _zero()).cast("decimal(28,2)").alias("earlier_year_net"),
    )


def party_switchers(spark: SparkSession, folder: str) -> DataFrame:
    """Deputy-legislatures with more than one party in the deputy dimension, the cause of doubled top-spender totals."""
    d = deputies(spark, folder)
    agg = d.groupBy("deputy_id", "legislature_year").agg(
        F.count_distinct("deputy_party").alias("parties"),
        F.array_join(F.array_sort(F.collect_set("deputy_party")), ",").alias("party_list"),
        F.count(F.lit(1)).alias("dim_rows"),
    )
    return agg.where(F.col("parties") >= 2)


def _month_text(m: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor((m - 1) / 12).cast("int"), ((m - 1) % 12 + 1).cast("int"))


def party_month_counts(lines: DataFrame) -> DataFrame:
    """Lines per deputy, month index (``ano * 12 + mes``) and party."""
    month = (F.col("ano") * 12 + F.col("mes")).alias("m")
    return lines.where(F.col("siglaPartido").isNotNull()).groupBy("numeroDeputadoID", month, "siglaPartido").agg(
        F.count(F.lit(1)).alias("n")
    )


def periods_from_counts(counts: DataFrame) -> DataFrame:
    """Party periods per deputy: each observed month takes the party on most
    of its lines (ties to the smaller), and a period is a run of consecutive
    observed months with one party."""
    monthly = counts.groupBy("numeroDeputadoID", "m").agg(
        F.min_by("siglaPartido", F.struct(-F.col("n"), F.col("siglaPartido"))).alias("siglaPartido")
    )
    w = Window.partitionBy("numeroDeputadoID").orderBy("m")
    changed = F.coalesce(F.lag("siglaPartido").over(w) != F.col("siglaPartido"), F.lit(True)).cast("int")
    numbered = monthly.withColumn("_period", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("numeroDeputadoID", "_period").agg(
        F.first("siglaPartido").alias("siglaPartido"), F.min("m").alias("_from"), F.max("m").alias("_to")
    )
    last = Window.partitionBy("numeroDeputadoID")
    return periods.select(
        "numeroDeputadoID",
        "siglaPartido",
        _month_text(F.col("_from")).alias("valid_from"),
        _month_text(F.col("_to")).alias("valid_to"),
        (F.col("_to") == F.max("_to").over(last)).alias("is_current"),
    )


def party_periods(lines: DataFrame) -> DataFrame:
    """Party periods computed from claim lines in one pass."""
    return periods_from_counts(party_month_counts(lines))


def repeated_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of claim lines equal in every column, with their number of copies."""
    lines = claims(spark, folder)
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select("idDocumento", "numeroDeputadoID", "source_file", "loaded_at", "valorDocumento", "copies")


def receipt_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts carried on several distinct claim lines, with lines, deputies and totals."""
    lines = not_sentinel(claims(spark, folder)).distinct()
    agg = lines.groupBy(F.col("idDocumento").alias("receipt_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("numeroDeputadoID").alias("deputies"),
        F.sum(money("valorDocumento")).alias("gross_amount"),
        _net().alias("net_amount"),
    )
    return agg.where(F.col("lines") >= 2)



# What the reports return, stated in SQL (DuckDB) over the staged tables.
_FACT = lake_jobs.EXPENSE_FACT_SQL
_DEPUTY = lake_jobs.DEPUTY_DIM_SQL
_LINES = f"(SELECT * FROM claim_records WHERE {sql.NON_SENTINEL})"

TOP_SPENDER_SQL = f"""
SELECT d.deputy_name, d.deputy_party, TRY_CAST(sum(f.net_amount) AS DECIMAL(13,2)) AS net_amount
FROM ({_FACT}) f JOIN ({_DEPUTY}) d ON f.deputy_id = d.deputy_id
WHERE f.accrual_year = 2017
GROUP BY d.deputy_name, d.deputy_party
ORDER BY net_amount DESC NULLS LAST, deputy_name ASC NULLS LAST, deputy_party ASC NULLS LAST
LIMIT 1
"""

SPEND_BY_PARTY_YEAR_SQL = f"""
SELECT siglaPartido, ano, {sql.money_sum('valorLiquido')} AS net_amount, count(*) AS lines,
       count(DISTINCT numeroDeputadoID) AS deputies, count(DISTINCT idDocumento) AS receipts
FROM {_LINES} GROUP BY siglaPartido, ano
"""

SPEND_BY_STATE_YEAR_SQL = f"""
SELECT siglaUF, ano, net_amount, deputies, CAST(net_amount AS DOUBLE) / deputies AS net_per_deputy
FROM (SELECT siglaUF, ano, {sql.money_sum('valorLiquido')} AS net_amount, count(DISTINCT numeroDeputadoID) AS deputies
      FROM {_LINES} GROUP BY siglaUF, ano)
"""

SPEND_BY_CATEGORY_YEAR_SQL = f"""
SELECT category, ano, lines, gross_amount, disallowed_amount, net_amount,
       CASE WHEN gross_amount <> 0 THEN CAST(disallowed_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE) END AS disallowed_share
FROM (SELECT {sql.category('descricao')} AS category, ano, count(*) AS lines,
             {sql.money_sum('valorDocumento')} AS gross_amount, {sql.money_sum('valorGlosa')} AS disallowed_amount,
             {sql.money_sum('valorLiquido')} AS net_amount
      FROM {_LINES} GROUP BY ALL)
"""

MONTHLY_SPEND_BY_DEPUTY_SQL = f"""
SELECT numeroDeputadoID, ano, mes, {sql.money_sum('valorLiquido')} AS net_amount, count(*) AS lines
FROM {_LINES} GROUP BY numeroDeputadoID, ano, mes
"""

TOP_SPENDERS_BY_YEAR_SQL = f"""
WITH totals AS (SELECT accrual_year, deputy_id, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount
                FROM ({_FACT}) GROUP BY ALL HAVING sum(net_amount) IS NOT NULL),
     ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY accrual_year ORDER BY net_amount DESC, deputy_id ASC NULLS LAST) AS INTEGER) AS rank
                FROM totals),
     names AS (SELECT deputy_id, min(deputy_name) AS deputy_name FROM ({_DEPUTY}) GROUP BY ALL)
SELECT r.accrual_year, r.rank, r.deputy_id, n.deputy_name, r.net_amount
FROM ranked r LEFT JOIN names n ON r.deputy_id = n.deputy_id WHERE r.rank <= 3
"""

DEPUTY_RANK_IN_STATE_SQL = f"""
WITH per_state AS (SELECT numeroDeputadoID, ano, siglaUF, count(*) AS n, sum({sql.money('valorLiquido')}) AS net
                   FROM {_LINES} GROUP BY ALL),
     per_deputy AS (SELECT numeroDeputadoID, ano,
                           arg_min_null(siglaUF, (-n, siglaUF IS NULL, siglaUF)) AS siglaUF,
                           CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_amount
                    FROM per_state GROUP BY ALL)
SELECT numeroDeputadoID, ano, siglaUF, net_amount,
       CAST(rank() OVER (PARTITION BY siglaUF, ano ORDER BY net_amount DESC) AS INTEGER) AS state_rank,
       count(*) OVER (PARTITION BY siglaUF, ano) AS state_deputies
FROM per_deputy
"""

DEPUTY_RUNNING_TOTAL_SQL = f"""
WITH m AS (SELECT numeroDeputadoID, ano, mes, CAST(coalesce(net_amount, 0) AS DECIMAL(28,2)) AS net_amount
           FROM ({MONTHLY_SPEND_BY_DEPUTY_SQL}))
SELECT numeroDeputadoID, ano, mes, net_amount,
       CAST(sum(net_amount) OVER w AS DECIMAL(38,2)) AS running_net,
       lag(net_amount) OVER w AS previous_net,
       CAST(net_amount - lag(net_amount) OVER w AS DECIMAL(29,2)) AS change
FROM m WINDOW w AS (PARTITION BY numeroDeputadoID, ano ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CATEGORY_YEAR_PIVOT_SQL = f"""
SELECT {sql.category('descricao')} AS category,
       {', '.join(f"CAST(sum(CASE WHEN ano = {y} THEN {sql.money('valorLiquido')} END) AS DECIMAL(28,2)) AS y{y}" for y in PIVOT_YEARS)}
FROM {_LINES} WHERE ano BETWEEN 2015 AND 2022 GROUP BY 1
"""

SPEND_ROLLUP_STATE_PARTY_SQL = f"""
SELECT CASE grouping(siglaUF, siglaPartido) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       siglaUF, siglaPartido, {sql.money_sum('valorLiquido')} AS net_amount, count(*) AS lines
FROM {_LINES} GROUP BY ROLLUP (siglaUF, siglaPartido)
"""

WEEKDAY_SPEND_SQL = f"""
SELECT t.weekday, t.hour, count(*) AS fact_rows, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_amount
FROM ({_FACT}) f LEFT JOIN ({lake_jobs.TIME_DIM_SQL}) t ON f.receipt_time = t.full_datetime
GROUP BY t.weekday, t.hour
"""

SENTINEL_CLAIMS_SQL = f"""
SELECT ano, CASE WHEN idDocumento IS NULL THEN 'null' ELSE 'zero' END AS id_kind, count(*) AS lines,
       count(DISTINCT numeroDeputadoID) AS deputies, {sql.money_sum('valorLiquido')} AS net_amount
FROM claim_records WHERE idDocumento IS NULL OR idDocumento = 0 GROUP BY ALL
"""

DEPUTIES_WITHOUT_FACTS_SQL = f"""
SELECT * FROM ({_DEPUTY}) d
WHERE NOT EXISTS (SELECT 1 FROM ({_FACT}) f WHERE f.deputy_id = d.deputy_id)
"""

SOURCE_FILE_INVENTORY_SQL = f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE idDocumento IS NULL OR idDocumento = 0) AS sentinel_lines,
       min(ano) AS min_ano, max(ano) AS max_ano, {sql.money_sum('valorDocumento')} AS gross_amount,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM claim_records GROUP BY source_file
"""

DEPUTY_YEAR_PROFILE_SQL = f"""
SELECT numeroDeputadoID, ano, lines, receipts, suppliers, categories, net_amount,
       CASE WHEN net_amount <> 0 THEN CAST(air AS DOUBLE) / CAST(net_amount AS DOUBLE) END AS air_share
FROM (SELECT numeroDeputadoID, ano, count(*) AS lines, count(DISTINCT idDocumento) AS receipts,
             count(DISTINCT {sql.supplier_key('cnpjCPF')}) AS suppliers,
             count(DISTINCT {sql.category('descricao')}) AS categories,
             {sql.money_sum('valorLiquido')} AS net_amount,
             coalesce(sum(CASE WHEN {sql.category('descricao')} = '{AIR_TICKET_CATEGORY}' THEN {sql.money('valorLiquido')} END), 0) AS air
      FROM {_LINES} GROUP BY ALL)
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT ano, CAST(floor(date_diff('second', {sql.next_month_start('ano', 'mes')}, loaded_at) / 86400) AS INTEGER) AS delay_days
           FROM claim_records)
SELECT ano, count(*) AS lines, count(*) FILTER (WHERE delay_days > 180) AS late_lines,
       count(*) FILTER (WHERE delay_days > 180) / count(*) AS late_share, max(delay_days) AS max_delay_days
FROM d GROUP BY ano
"""

ISSUE_ACCRUAL_GAP_SQL = f"""
SELECT accrual_year, count(*) AS fact_rows, count(*) FILTER (WHERE receipt_time IS NULL) AS no_time_rows,
       count(*) FILTER (WHERE year(receipt_time) < accrual_year) AS earlier_year_rows,
       count(*) FILTER (WHERE year(receipt_time) > accrual_year) AS later_year_rows,
       CAST(coalesce(sum(net_amount) FILTER (WHERE year(receipt_time) < accrual_year), 0) AS DECIMAL(28,2)) AS earlier_year_net
FROM ({_FACT}) GROUP BY accrual_year
"""

PARTY_SWITCHERS_SQL = f"""
SELECT deputy_id, legislature_year, count(DISTINCT deputy_party) AS parties,
       array_to_string(list_sort(list_distinct(list(deputy_party))), ',') AS party_list, count(*) AS dim_rows
FROM ({_DEPUTY}) GROUP BY ALL HAVING count(DISTINCT deputy_party) >= 2
"""


REPEATED_CLAIM_LINES_SQL = f"""
SELECT idDocumento, numeroDeputadoID, source_file, loaded_at, valorDocumento, count(*) AS copies
FROM claim_records GROUP BY {', '.join(CLAIM_LINE_COLUMNS)} HAVING count(*) >= 2
"""

RECEIPT_SPLIT_LINES_SQL = f"""
SELECT idDocumento AS receipt_id, count(*) AS lines, count(DISTINCT numeroDeputadoID) AS deputies,
       {sql.money_sum('valorDocumento')} AS gross_amount, {sql.money_sum('valorLiquido')} AS net_amount
FROM (SELECT DISTINCT * FROM claim_records WHERE {sql.NON_SENTINEL}) GROUP BY idDocumento HAVING count(*) >= 2
"""
