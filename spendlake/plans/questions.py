"""Questions that SQL users ask of the stored tables, as table functions.

:func:`register_questions` opens the star tables under their names and defines
the functions in the session, so that for example ``SELECT * FROM
spend_against_peers(2017)`` answers for any accrual year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.plans import sqltext as sql
from spendlake.plans.lake_jobs import DEPUTY_DIM_SQL, EXPENSE_FACT_SQL, deputies, fact
from spendlake.schemas import TAB_DEPUTY, TAB_EXPENSE
from spendlake.sources.storage import read_table, replace_table, scratch_folder

#: The deputy names and parties with the highest net spend, as in ``reports.top_spenders``.
TOP_SPENDER_OF = """
CREATE OR REPLACE TEMPORARY FUNCTION top_spender_of(of_year INT)
RETURNS TABLE (deputy_name STRING, deputy_party STRING, net_amount DECIMAL(13,2))
RETURN
  SELECT deputy_name, deputy_party, try_cast(sum(net_amount) AS DECIMAL(13,2)) AS net_amount
  FROM tab_expense JOIN tab_deputy USING (deputy_id)
  WHERE accrual_year = of_year
  GROUP BY deputy_name, deputy_party
  ORDER BY net_amount DESC NULLS LAST, deputy_name ASC NULLS LAST, deputy_party ASC NULLS LAST
  LIMIT 1
"""

#: What each deputy spent in each category, beside the median of all deputies of the same state.
#: Deputies who spent nothing in a category count as zeros.
SPEND_AGAINST_PEERS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION spend_against_peers(of_year INT)
RETURNS TABLE (deputy_id BIGINT, category STRING, deputy_state STRING, net_amount DECIMAL(28,2), peers BIGINT, peer_median DOUBLE)
RETURN
  WITH spend AS (
    SELECT deputy_id, upper(regexp_replace(expense_description, '(?U)^\\s+|\\s+$', '')) AS category,
           coalesce(CAST(sum(net_amount) AS DECIMAL(28,2)), 0.00BD) AS net_amount
    FROM tab_expense WHERE accrual_year = of_year GROUP BY ALL),
  states AS (SELECT deputy_id, min(deputy_state) AS deputy_state FROM tab_deputy WHERE deputy_state != '' GROUP BY deputy_id),
  placed AS (SELECT spend.*, deputy_state FROM spend LEFT JOIN states USING (deputy_id)),
  sizes AS (SELECT deputy_state, count(DISTINCT deputy_id) AS peers FROM placed GROUP BY deputy_state),
  sorted AS (
    SELECT p.deputy_state, category, peers,
           array_sort(concat(collect_list(net_amount), array_repeat(0.00BD, CAST(peers - count(*) AS INT)))) AS amounts
    FROM placed p JOIN sizes s ON p.deputy_state <=> s.deputy_state GROUP BY p.deputy_state, category, peers),
  medians AS (
    SELECT *, CAST(amounts[CAST((peers - 1) DIV 2 AS INT)] + amounts[CAST(peers DIV 2 AS INT)] AS DOUBLE) / 2 AS peer_median FROM sorted)
  SELECT p.deputy_id, p.category, p.deputy_state, p.net_amount, m.peers, m.peer_median
  FROM placed p JOIN medians m ON p.deputy_state <=> m.deputy_state AND p.category <=> m.category
"""


def register_questions(spark: SparkSession, star_root: str) -> None:
    """Open the stored expenses and deputies for SQL and define the questions."""
    for spec in (TAB_EXPENSE, TAB_DEPUTY):
        read_table(spark, spec, star_root).createOrReplaceTempView(spec.name)
    for question in (TOP_SPENDER_OF, SPEND_AGAINST_PEERS):
        spark.sql(question)


def spend_against_peers(spark: SparkSession, folder: str, year: int = 2017) -> DataFrame:
    """Store the folder's expenses and deputies and ask how deputies spent against others of their state."""
    root = scratch_folder(spark, "star")
    replace_table(spark, fact(spark, folder), TAB_EXPENSE, root)
    replace_table(spark, deputies(spark, folder), TAB_DEPUTY, root)
    register_questions(spark, root)
    return spark.sql("SELECT * FROM spend_against_peers(:year)", {"year": year})


# The answer for 2017, stated in SQL (DuckDB) over the staged tables: every deputy is paired with every category.
SPEND_AGAINST_PEERS_SQL = f"""
WITH spend AS (SELECT deputy_id, {sql.category('expense_description')} AS category, coalesce(sum(net_amount), 0) AS net_amount
               FROM ({EXPENSE_FACT_SQL}) WHERE accrual_year = 2017 GROUP BY ALL),
     states AS (SELECT deputy_id, min(deputy_state) AS deputy_state FROM ({DEPUTY_DIM_SQL}) WHERE deputy_state != '' GROUP BY ALL),
     people AS (SELECT DISTINCT deputy_id, deputy_state FROM spend LEFT JOIN states USING (deputy_id)),
     medians AS (SELECT p.deputy_state, c.category, count(*) AS peers, median(CAST(coalesce(s.net_amount, 0) AS DOUBLE)) AS peer_median
                 FROM people p CROSS JOIN (SELECT DISTINCT category FROM spend) c
                 LEFT JOIN spend s ON s.deputy_id = p.deputy_id AND s.category IS NOT DISTINCT FROM c.category GROUP BY ALL)
SELECT s.deputy_id, s.category, p.deputy_state, s.net_amount, m.peers, m.peer_median
FROM spend s JOIN people p USING (deputy_id)
JOIN medians m ON m.deputy_state IS NOT DISTINCT FROM p.deputy_state AND m.category IS NOT DISTINCT FROM s.category
"""
