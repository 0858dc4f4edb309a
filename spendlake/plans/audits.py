"""Audit screens over claim lines and the expense fact.

Each screen flags patterns auditors look at first: weekend meals, round
amounts, first-digit distributions, extreme amounts, repeated billing within
days, air legs and tickets for other passengers, and malformed tax ids.
Group statistics are aggregated once and joined back (never a window over a
whole category), so a category holding a third of all lines stays spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.keys import supplier_key, supplier_kind
from spendlake.functions.parsing import money
from spendlake.functions.taxid import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2, CPF_WEIGHTS_1, CPF_WEIGHTS_2, only_digits, tax_id_kind, with_tax_id_validity
from spendlake.functions.text import category, collapse_blanks, strip_blanks
from spendlake.operators.pairs import near_pairs
from spendlake.operators.star import not_sentinel
from spendlake.plans import lake_jobs
from spendlake.plans import sqltext as sql
from spendlake.plans.lake_jobs import claims, fact

MEAL_CATEGORY = "REFEICAO DO PARLAMENTAR"
# weekday(): Monday is 0, so Saturday and Sunday are 5 and 6.
WEEKEND_DAYS = (5, 6)


def weekend_meal() -> Column:
    """Whether a fact is a meal issued on a Saturday or Sunday."""
    return (category("expense_description") == MEAL_CATEGORY) & F.weekday("receipt_time").isin(*WEEKEND_DAYS)


def weekend_meal_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Meal facts issued on a Saturday or Sunday, per deputy and year, with the share of that deputy-year's meal facts they make up."""
    f = fact(spark, folder)
    meals = f.where(category("expense_description") == MEAL_CATEGORY)
    weekend = weekend_meal()
    agg = meals.groupBy("deputy_id", "accrual_year").agg(
        F.count_if(weekend).alias("weekend_rows"),
        F.sum(F.when(weekend, F.col("net_amount"))).alias("weekend_net"),
        F.count(F.lit(1)).alias("meal_rows"),
    )
    return agg.where(F.col("weekend_rows") > 0).withColumn(
        "weekend_share", F.col("weekend_rows") / F.col("meal_rows")
    )


ROUND_UNIT = 100
MIN_LINES_ROUND = 50


def round_amount_share(spark: SparkSession, folder: str, min_lines: int = MIN_LINES_ROUND) -> DataFrame:
    """Per deputy with at least ``min_lines`` positive lines: how many gross amounts are whole multiples of 100.00."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("valorDocumento") > 0)
    gross = money("valorDocumento")
    agg = lines.groupBy("numeroDeputadoID").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(gross % ROUND_UNIT == 0).alias("round_lines")
    )
    return agg.where(F.col("lines") >= min_lines).withColumn("round_share", F.col("round_lines") / F.col("lines"))


MIN_LINES_BENFORD = 100


def benford_first_digit(spark: SparkSession, folder: str, min_lines: int = MIN_LINES_BENFORD) -> DataFrame:
    """Per deputy, the nine first-digit counts against Benford's law, with a
    chi-square statistic. Counts come from one conditional aggregate per
    deputy, so digits that never occur still get a row."""
    gross = money("valorDocumento")
    lines = not_sentinel(claims(spark, folder)).where(gross >= 1)
    first = F.substring(F.floor(gross).cast("string"), 1, 1).cast("int")
    counts = lines.groupBy("numeroDeputadoID").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(first == d).alias(f"d{d}") for d in range(1, 10)]
    ).where(F.col("lines") >= min_lines)
    pairs = ", ".join(f"{d}, d{d}" for d in range(1, 10))
    long = counts.selectExpr("numeroDeputadoID", "lines", f"stack(9, {pairs}) as (digit, digit_count)")
    expected = F.log10(1 + 1 / F.col("digit"))
    n = F.col("lines").cast("double")
    cell = F.pow(F.col("digit_count") - n * expected, 2) / (n * expected)
    with_cells = long.select(
        "numeroDeputadoID",
        F.col("digit").cast("int").alias("digit"),
        "lines",
        "digit_count",
        (F.col("digit_count") / n).alias("observed_share"),
        expected.alias("expected_share"),
        cell.alias("_cell"),
    )
    chi = with_cells.groupBy("numeroDeputadoID").agg(F.sum("_cell").alias("chi_square"))
    return with_cells.join(chi, "numeroDeputadoID").drop("_cell")


Z_LIMIT = 4.0


def amount_outliers(spark: SparkSession, folder: str, z_limit: float = Z_LIMIT) -> DataFrame:
    """Lines whose gross amount lies more than ``z_limit`` population standard deviations from the mean of their category and year."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("valorDocumento").isNotNull()).select(
        "idDocumento", "numeroDeputadoID", category("descricao").alias("category"), "ano", "valorDocumento"
    )
    stats = lines.groupBy(F.col("category").alias("_cat"), F.col("ano").alias("_ano")).agg(
        F.avg("valorDocumento").alias("_mean"), F.stddev_pop("valorDocumento").alias("_std")
    ).where(F.col("_std") > 0)
    joined = lines.join(stats, F.col("category").eqNullSafe(F.col("_cat")) & (F.col("ano") == F.col("_ano")))
    z = (F.col("valorDocumento") - F.col("_mean")) / F.col("_std")
    return joined.select(
        "idDocumento", "numeroDeputadoID", "category", "ano", "valorDocumento", z.alias("z")
    ).where(F.abs(F.col("z")) > z_limit)


def air_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Air legs from the travel-leg text (``A/B/C`` gives ``A-B`` and ``B-C``);
    a line's net amount is split evenly over its legs."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("trecho").isNotNull())
    codes = F.filter(F.split(F.upper(strip_blanks("trecho")), "/"), lambda x: x != "")
    with_codes = lines.select("idDocumento", money("valorLiquido").alias("net"), codes.alias("codes"))
    n_legs = F.size("codes") - 1
    legs = with_codes.where(n_legs >= 1).select(
        "idDocumento",
        F.round(F.col("net") / n_legs, 2).alias("leg_net"),
        F.explode(F.arrays_zip(F.slice("codes", 1, n_legs).alias("o"), F.slice("codes", 2, n_legs).alias("d"))).alias("leg"),
    )
    return legs.groupBy(F.col("leg.o").alias("origin"), F.col("leg.d").alias("destination")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("idDocumento").alias("tickets"),
        F.sum("leg_net").cast("decimal(28,2)").alias("net_amount"),
    )


def for_another() -> Column:
    """Whether a line's ticket names a passenger who isn't the deputy."""
    return F.col("passageiro").isNotNull() & ~collapse_blanks("passageiro").eqNullSafe(collapse_blanks("nomeParlamentar"))


def third_party_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Per deputy and year with tickets for someone else: ticket lines, lines for other passengers, distinct passengers and their net."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("passageiro").isNotNull())
    passenger, other = collapse_blanks("passageiro"), for_another()
    agg = lines.groupBy("numeroDeputadoID", "ano").agg(
        F.count(F.lit(1)).alias("ticket_lines"),
        F.count_if(other).alias("other_lines"),
        F.count_distinct(F.when(other, passenger)).alias("other_passengers"),
        F.sum(F.when(other, money("valorLiquido"))).alias("other_net"),
    )
    return agg.where(F.col("other_lines") > 0)


NEAR_HOURS = 72


def near_duplicate_claims(spark: SparkSession, folder: str, hours: int = NEAR_HOURS) -> DataFrame:
    """Pairs of different receipts of one deputy to one supplier with the same
    gross amount issued at most ``hours`` apart."""
    f = fact(spark, folder).where(
        F.col("supplier_id").isNotNull() & F.col("receipt_time").isNotNull() & F.col("receipt_amount").isNotNull()
    )
    return near_pairs(f, ["deputy_id", "supplier_id", "receipt_amount"], "receipt_id", "receipt_time", hours)


def tax_id_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct supplier tax-id text with its digits, kind, check-digit verdict and line count."""
    per_text = claims(spark, folder).groupBy(F.col("cnpjCPF").alias("cnpj_cpf")).agg(F.count(F.lit(1)).alias("lines"))
    with_digits = per_text.select("cnpj_cpf", only_digits("cnpj_cpf").alias("digits"), "lines")
    checked = with_tax_id_validity(with_digits, "digits", "valid")
    return checked.select("cnpj_cpf", "digits", tax_id_kind("digits").alias("kind"), "valid", "lines")


def supplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct supplier tax-id text with the positional supplier key the fact derives, its kind and line count."""
    per_text = claims(spark, folder).groupBy(F.col("cnpjCPF").alias("cnpj_cpf")).agg(F.count(F.lit(1)).alias("lines"))
    key = supplier_key("cnpj_cpf")
    return per_text.select("cnpj_cpf", key.alias("supplier_id"), supplier_kind(key).alias("supplier_kind"), "lines")


# What the audits return, stated in SQL (DuckDB) over the staged tables.
_FACT = lake_jobs.EXPENSE_FACT_SQL
_LINES = f"(SELECT * FROM claim_records WHERE {sql.NON_SENTINEL})"

WEEKEND_MEAL_CLAIMS_SQL = f"""
SELECT deputy_id, accrual_year, weekend_rows, weekend_net, meal_rows, weekend_rows / meal_rows AS weekend_share
FROM (SELECT deputy_id, accrual_year,
             count(*) FILTER (WHERE isodow(receipt_time) IN (6, 7)) AS weekend_rows,
             CAST(sum(net_amount) FILTER (WHERE isodow(receipt_time) IN (6, 7)) AS DECIMAL(28,2)) AS weekend_net,
             count(*) AS meal_rows
      FROM ({_FACT})
      WHERE {sql.category('expense_description')} = '{MEAL_CATEGORY}'
      GROUP BY ALL)
WHERE weekend_rows > 0
"""

ROUND_AMOUNT_SHARE_SQL = f"""
SELECT numeroDeputadoID, lines, round_lines, round_lines / lines AS round_share
FROM (SELECT numeroDeputadoID, count(*) AS lines,
             count(*) FILTER (WHERE {sql.money('valorDocumento')} % 100 = 0) AS round_lines
      FROM {_LINES} WHERE valorDocumento > 0 GROUP BY ALL)
WHERE lines >= 50
"""

BENFORD_FIRST_DIGIT_SQL = f"""
WITH l AS (SELECT numeroDeputadoID, CAST(substr(CAST(floor({sql.money('valorDocumento')}) AS VARCHAR), 1, 1) AS INTEGER) AS d
           FROM {_LINES} WHERE {sql.money('valorDocumento')} >= 1),
     dep AS (SELECT numeroDeputadoID, count(*) AS lines FROM l GROUP BY ALL HAVING count(*) >= 100),
     cells AS (SELECT dep.numeroDeputadoID, CAST(g.digit AS INTEGER) AS digit, dep.lines,
                      (SELECT count(*) FROM l WHERE l.numeroDeputadoID = dep.numeroDeputadoID AND l.d = g.digit) AS digit_count,
                      log10(1 + 1 / g.digit) AS expected_share
               FROM dep, (SELECT unnest(range(1, 10)) AS digit) g)
SELECT numeroDeputadoID, digit, lines, digit_count, digit_count / lines AS observed_share, expected_share,
       sum(power(digit_count - lines * expected_share, 2) / (lines * expected_share)) OVER (PARTITION BY numeroDeputadoID) AS chi_square
FROM cells
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH l AS (SELECT idDocumento, numeroDeputadoID, {sql.category('descricao')} AS category, ano, valorDocumento
           FROM {_LINES} WHERE valorDocumento IS NOT NULL),
     s AS (SELECT category, ano, avg(valorDocumento) AS mean, stddev_pop(valorDocumento) AS std FROM l GROUP BY ALL)
SELECT l.idDocumento, l.numeroDeputadoID, l.category, l.ano, l.valorDocumento, (l.valorDocumento - s.mean) / s.std AS z
FROM l JOIN s ON l.category IS NOT DISTINCT FROM s.category AND l.ano = s.ano
WHERE s.std > 0 AND abs((l.valorDocumento - s.mean) / s.std) > 4
"""

AIR_ROUTES_SQL = f"""
WITH c AS (SELECT idDocumento, CAST({sql.money('valorLiquido')} * 100 AS BIGINT) AS cents,
                  list_filter(string_split(upper(regexp_replace(trecho, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '/'), lambda x: x <> '') AS codes
           FROM {_LINES} WHERE trecho IS NOT NULL),
     legs AS (SELECT idDocumento, cents, len(codes) - 1 AS n, codes[i] AS origin, codes[i + 1] AS destination
              FROM c, LATERAL (SELECT unnest(range(1, len(codes))) AS i) WHERE len(codes) >= 2)
SELECT origin, destination, count(*) AS legs, count(DISTINCT idDocumento) AS tickets,
       CAST(sum(sign(cents) * floor((2 * abs(cents) + n) / (2 * n))) / 100 AS DECIMAL(28,2)) AS net_amount
FROM legs GROUP BY origin, destination
"""

THIRD_PARTY_PASSENGERS_SQL = f"""
WITH l AS (SELECT *, {sql.collapse_blanks('passageiro')} AS p,
                  {sql.collapse_blanks('passageiro')} IS DISTINCT FROM {sql.collapse_blanks('nomeParlamentar')} AS other
           FROM {_LINES} WHERE passageiro IS NOT NULL)
SELECT numeroDeputadoID, ano, count(*) AS ticket_lines, count(*) FILTER (WHERE other) AS other_lines,
       count(DISTINCT p) FILTER (WHERE other) AS other_passengers,
       CAST(sum({sql.money('valorLiquido')}) FILTER (WHERE other) AS DECIMAL(28,2)) AS other_net
FROM l GROUP BY ALL HAVING count(*) FILTER (WHERE other) > 0
"""

NEAR_DUPLICATE_CLAIMS_SQL = f"""
WITH f AS (SELECT * FROM ({_FACT}) WHERE supplier_id IS NOT NULL AND receipt_time IS NOT NULL AND receipt_amount IS NOT NULL)
SELECT a.deputy_id, a.supplier_id, a.receipt_amount, a.receipt_id AS receipt_id_a, b.receipt_id AS receipt_id_b,
       abs(epoch(a.receipt_time) - epoch(b.receipt_time)) / 3600.0 AS hours_apart
FROM f a JOIN f b ON a.deputy_id = b.deputy_id AND a.supplier_id = b.supplier_id AND a.receipt_amount = b.receipt_amount
WHERE a.receipt_id < b.receipt_id AND abs(epoch(a.receipt_time) - epoch(b.receipt_time)) <= {NEAR_HOURS} * 3600
"""

_DIGITS = "regexp_replace(cnpj_cpf, '[^0-9]', '', 'g')"
TAX_ID_CHECK_DIGITS_SQL = f"""
SELECT cnpj_cpf, digits,
       CASE length(digits) WHEN 14 THEN 'company' WHEN 11 THEN 'person' ELSE 'invalid' END AS kind,
       CASE WHEN digits IS NULL THEN NULL
            WHEN length(digits) = 14 THEN {sql.check_digit('digits', CNPJ_WEIGHTS_1)} = CAST(substr(digits, 13, 1) AS INTEGER)
                                      AND {sql.check_digit('digits', CNPJ_WEIGHTS_2)} = CAST(substr(digits, 14, 1) AS INTEGER)
            WHEN length(digits) = 11 THEN {sql.check_digit('digits', CPF_WEIGHTS_1)} = CAST(substr(digits, 10, 1) AS INTEGER)
                                      AND {sql.check_digit('digits', CPF_WEIGHTS_2)} = CAST(substr(digits, 11, 1) AS INTEGER)
            ELSE false END AS valid,
       lines
FROM (SELECT cnpjCPF AS cnpj_cpf, {_DIGITS.replace('cnpj_cpf', 'cnpjCPF')} AS digits, count(*) AS lines
      FROM claim_records GROUP BY cnpjCPF)
"""

SUPPLIER_KEYS_SQL = f"""
SELECT cnpj_cpf, supplier_id,
       CASE WHEN starts_with(supplier_id, 'F') THEN 'person' WHEN starts_with(supplier_id, 'J') THEN 'company' END AS supplier_kind,
       lines
FROM (SELECT cnpjCPF AS cnpj_cpf, {sql.supplier_key('cnpjCPF')} AS supplier_id, count(*) AS lines FROM claim_records GROUP BY cnpjCPF)
"""
