"""Supplier analyses: who is paid, how concentrated, and how they match the
company register.

Joins between the fact and the register's company dimension are left to the
planner: the register holds every company in the country, far too many to
broadcast blindly, and adaptive execution switches to a broadcast when the
runtime size allows. Reports that only need a supplier's sums add its facts up
before the join, so a supplier with a large share of the facts is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import company_key, supplier_key
from spendlake.functions.parsing import decimal_comma, digits_int, null_if_empty
from spendlake.functions.text import normalized_name
from spendlake.operators.star import not_sentinel
from spendlake.plans import lake_jobs
from spendlake.plans import sqltext as sql
from spendlake.plans.lake_jobs import claims, companies, deputies, fact
from spendlake.sources.folder import load

UNKNOWN_FORM = "UNKNOWN"


def _per_supplier_year(facts: DataFrame) -> DataFrame:
    """Facts of each supplier and year, counted and summed."""
    return facts.groupBy("supplier_id", "accrual_year").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("net_amount").alias("net_amount")
    )


def _suppliers_added_up() -> list[Column]:
    """Measures over rows of :func:`_per_supplier_year` that share a year."""
    return [
        F.sum("fact_rows").alias("fact_rows"),
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("net_amount").cast("decimal(28,2)").alias("net_amount"),
    ]


def spend_by_legal_form(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend per legal form of the supplying company (``UNKNOWN`` when unregistered or unlabelled) and year."""
    f = _per_supplier_year(fact(spark, folder).where(F.col("supplier_id").startswith("J")))
    labels = companies(spark, folder).groupBy("company_id").agg(F.min("company_classification").alias("_label"))
    joined = f.join(labels, f["supplier_id"] == labels["company_id"], "left")
    return joined.groupBy(
        F.coalesce(F.col("_label"), F.lit(UNKNOWN_FORM)).alias("company_classification"), "accrual_year"
    ).agg(*_suppliers_added_up())


SIZE_CLASSES = {1: "micro", 3: "small", 5: "other"}


def spend_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend per size class of the supplying company and accrual year.

    A company fact row takes the register's size code of its company key
    (the smallest code when the register disagrees); unregistered companies
    and records without a code are ``unknown``. Person suppliers are left
    out. Each fact row counts once."""
    f = _per_supplier_year(fact(spark, folder).where(F.col("supplier_id").startswith("J")))
    register = load(spark, folder, "company_register")
    sizes = register.select(
        company_key(null_if_empty("cnpj_root")).alias("_key"), digits_int("size_code").alias("_size")
    ).where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("_size").alias("_size"))
    joined = f.join(sizes, f["supplier_id"] == sizes["_key"], "left")
    label = F.coalesce(F.create_map(*[x for k, v in SIZE_CLASSES.items() for x in (F.lit(k), F.lit(v))])[F.col("_size")], F.lit("unknown"))
    return joined.groupBy(label.alias("size_class"), "accrual_year").agg(*_suppliers_added_up())


def expense_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with the register name and legal form of its company supplier, once per match."""
    f = fact(spark, folder)
    c = companies(spark, folder).where(F.col("company_id").isNotNull())
    joined = f.join(c, f["supplier_id"] == c["company_id"], "left")
    return joined.select(*f.columns, "company_name", "company_classification")


def top_suppliers_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` suppliers receiving the most net spend in each accrual year."""
    f = fact(spark, folder).where(F.col("supplier_id").isNotNull())
    totals = f.groupBy("accrual_year", "supplier_id").agg(
        F.sum("net_amount").alias("net_amount"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("deputy_id").alias("deputies"),
    ).where(F.col("net_amount").isNotNull())
    w = Window.partitionBy("accrual_year").orderBy(F.desc("net_amount"), F.asc("supplier_id"))
    top = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("accrual_year", "rank", "supplier_id", "net_amount", "fact_rows", "deputies")


def supplier_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per deputy and year: suppliers, total, top supplier and its share, and
    the Herfindahl index (sum of squared supplier shares)."""
    f = fact(spark, folder).where(F.col("supplier_id").isNotNull() & (F.col("net_amount") > 0))
    per = f.groupBy("deputy_id", "accrual_year", "supplier_id").agg(F.sum("net_amount").alias("s"))
    s = F.col("s").cast("double")
    agg = per.groupBy("deputy_id", "accrual_year").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("s").alias("total_net"),
        F.min_by("supplier_id", F.struct(-F.col("s"), F.col("supplier_id"))).alias("top_supplier"),
        F.max("s").alias("_top"),
        F.sum(s * s).alias("_sq"),
    )
    total = F.col("total_net").cast("double")
    return agg.select(
        "deputy_id",
        "accrual_year",
        "suppliers",
        "total_net",
        "top_supplier",
        (F.col("_top").cast("double") / total).alias("top_share"),
        (F.col("_sq") / (total * total)).alias("hhi"),
    )


MIN_SHARED_DEPUTIES = 20


def shared_suppliers(spark: SparkSession, folder: str, min_deputies: int = MIN_SHARED_DEPUTIES) -> DataFrame:
    """Suppliers paid by at least ``min_deputies`` deputies, with the parties and states of those deputies."""
    f = fact(spark, folder).where(F.col("supplier_id").isNotNull())
    per = f.groupBy("supplier_id").agg(
        F.count_distinct("deputy_id").alias("deputies"), F.sum("net_amount").alias("net_amount")
    ).where(F.col("deputies") >= min_deputies)
    pairs = f.select("supplier_id", "deputy_id").distinct().join(per.select("supplier_id"), "supplier_id", "left_semi")
    d = deputies(spark, folder).select("deputy_id", "deputy_party", "deputy_state")
    reach = pairs.join(d, "deputy_id").groupBy("supplier_id").agg(
        F.count_distinct("deputy_party").alias("parties"), F.count_distinct("deputy_state").alias("states")
    )
    out = per.join(reach, "supplier_id", "left")
    return out.select(
        "supplier_id",
        "deputies",
        F.coalesce("parties", F.lit(0)).cast("bigint").alias("parties"),
        F.coalesce("states", F.lit(0)).cast("bigint").alias("states"),
        "net_amount",
    )


def person_supplier_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend paid to natural persons per deputy and year, with the largest person payee."""
    f = fact(spark, folder).where(F.col("supplier_id").startswith("F"))
    per = f.groupBy("deputy_id", "accrual_year", "supplier_id").agg(
        F.sum("net_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    rank_key = F.struct(F.col("s").isNull(), -F.col("s"), F.col("supplier_id"))
    agg = per.groupBy("deputy_id", "accrual_year").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("n").cast("bigint").alias("fact_rows"),
        F.sum("s").alias("net_amount"),
        F.min_by(F.struct("supplier_id", "s"), rank_key).alias("_top"),
    )
    return agg.select(
        "deputy_id",
        "accrual_year",
        "persons",
        "fact_rows",
        F.col("net_amount").cast("decimal(28,2)").alias("net_amount"),
        F.col("_top.supplier_id").alias("top_person"),
        F.col("_top.s").alias("top_person_net"),
    )


def unregistered_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Company suppliers that were paid but have no register record."""
    f = fact(spark, folder).where(F.col("supplier_id").startswith("J"))
    known = companies(spark, folder).select(F.col("company_id").alias("supplier_id")).where(F.col("supplier_id").isNotNull())
    paid = f.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("deputy_id").alias("deputies"),
        F.sum("net_amount").alias("net_amount"),
        F.min("accrual_year").alias("first_year"),
        F.max("accrual_year").alias("last_year"),
    )
    return paid.join(known.distinct(), "supplier_id", "left_anti")


CAPITAL_MULTIPLE = 10


def supplier_capital_ratio(spark: SparkSession, folder: str, multiple: float = CAPITAL_MULTIPLE) -> DataFrame:
    """Registered suppliers whose received spend exceeds ``multiple`` times their largest declared capital."""
    register = load(spark, folder, "company_register")
    capital = register.select(
        company_key(null_if_empty("cnpj_root")).alias("supplier_id"),
        decimal_comma(null_if_empty("capital_text")).alias("c"),
    ).groupBy("supplier_id").agg(F.max("c").alias("capital")).where(
        F.col("supplier_id").isNotNull() & F.col("capital").isNotNull()
    )
    received = fact(spark, folder).where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.sum("net_amount").alias("received")
    )
    joined = received.join(capital, "supplier_id")
    r = F.col("received").cast("double")
    keep = ((F.col("capital") > 0) & (r > multiple * F.col("capital"))) | ((F.col("capital") == 0) & (F.col("received") > 0))
    return joined.where(keep).select(
        "supplier_id", "capital", "received", F.when(F.col("capital") != 0, r / F.col("capital")).alias("ratio")
    )


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each supplier's name. Every raw spelling has one
    normalised form, so distinct raw names add up over normalised names and
    the whole job is three partial aggregations, no join."""
    lines = not_sentinel(claims(spark, folder)).where(F.col("cnpjCPF").isNotNull() & F.col("fornecedor").isNotNull())
    base = lines.select(supplier_key("cnpjCPF").alias("supplier_id"), F.col("fornecedor").alias("raw"))
    per_raw = base.groupBy("supplier_id", "raw").agg(F.count(F.lit(1)).alias("n"))
    per_raw = per_raw.withColumn("norm", normalized_name("raw"))
    per_norm = per_raw.groupBy("supplier_id", "norm").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("raws"))
    return per_norm.groupBy("supplier_id").agg(
        F.sum("raws").cast("bigint").alias("raw_names"),
        F.count(F.lit(1)).alias("normalized_names"),
        F.min_by("norm", F.struct(-F.col("n"), F.col("norm"))).alias("canonical_name"),
        F.sum("n").cast("bigint").alias("lines"),
    )


def register_root_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Company keys with several register records: records, names, capitals and shards."""
    register = load(spark, folder, "company_register")
    keyed = register.select(
        company_key(null_if_empty("cnpj_root")).alias("company_id"),
        "corporate_name",
        decimal_comma(null_if_empty("capital_text")).alias("capital"),
        "shard",
    ).where(F.col("company_id").isNotNull())
    agg = keyed.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("corporate_name").alias("names"),
        F.count_distinct("capital").alias("capitals"),
        F.count_distinct("shard").alias("shards"),
    )
    return agg.where(F.col("records") >= 2)


# What the supplier jobs return, stated in SQL (DuckDB) over the staged tables.
_FACT = lake_jobs.EXPENSE_FACT_SQL
_COMPANY = lake_jobs.COMPANY_DIM_BYTES_SQL

TOP_SUPPLIERS_BY_YEAR_SQL = f"""
WITH t AS (SELECT accrual_year, supplier_id, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount, count(*) AS fact_rows,
                  count(DISTINCT deputy_id) AS deputies
           FROM ({_FACT}) WHERE supplier_id IS NOT NULL GROUP BY ALL HAVING sum(net_amount) IS NOT NULL)
SELECT accrual_year, rank, supplier_id, net_amount, fact_rows, deputies
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY accrual_year ORDER BY net_amount DESC, supplier_id) AS INTEGER) AS rank FROM t)
WHERE rank <= 10
"""

SUPPLIER_CONCENTRATION_SQL = f"""
WITH per AS (SELECT deputy_id, accrual_year, supplier_id, sum(net_amount) AS s
             FROM ({_FACT}) WHERE supplier_id IS NOT NULL AND net_amount > 0 GROUP BY ALL)
SELECT deputy_id, accrual_year, count(*) AS suppliers, CAST(sum(s) AS DECIMAL(28,2)) AS total_net,
       arg_min_null(supplier_id, (-s, supplier_id)) AS top_supplier,
       CAST(max(s) AS DOUBLE) / CAST(sum(s) AS DOUBLE) AS top_share,
       sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) / (CAST(sum(s) AS DOUBLE) * CAST(sum(s) AS DOUBLE)) AS hhi
FROM per GROUP BY ALL
"""

SHARED_SUPPLIERS_SQL = f"""
WITH f AS (SELECT * FROM ({_FACT}) WHERE supplier_id IS NOT NULL),
     per AS (SELECT supplier_id, count(DISTINCT deputy_id) AS deputies, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount
             FROM f GROUP BY ALL HAVING count(DISTINCT deputy_id) >= 20),
     reach AS (SELECT p.supplier_id, count(DISTINCT d.deputy_party) AS parties, count(DISTINCT d.deputy_state) AS states
               FROM (SELECT DISTINCT supplier_id, deputy_id FROM f) p JOIN ({lake_jobs.DEPUTY_DIM_SQL}) d ON p.deputy_id = d.deputy_id
               GROUP BY ALL)
SELECT per.supplier_id, deputies, coalesce(parties, 0) AS parties, coalesce(states, 0) AS states, net_amount
FROM per LEFT JOIN reach USING (supplier_id)
"""

PERSON_SUPPLIER_SPEND_SQL = f"""
WITH per AS (SELECT deputy_id, accrual_year, supplier_id, CAST(sum(net_amount) AS DECIMAL(28,2)) AS s, count(*) AS n
             FROM ({_FACT}) WHERE starts_with(supplier_id, 'F') GROUP BY ALL)
SELECT deputy_id, accrual_year, count(*) AS persons, CAST(sum(n) AS BIGINT) AS fact_rows, CAST(sum(s) AS DECIMAL(28,2)) AS net_amount,
       arg_min_null(supplier_id, (s IS NULL, -s, supplier_id)) AS top_person,
       arg_min_null(s, (s IS NULL, -s, supplier_id)) AS top_person_net
FROM per GROUP BY ALL
"""

UNREGISTERED_SUPPLIERS_SQL = f"""
SELECT supplier_id, count(*) AS fact_rows, count(DISTINCT deputy_id) AS deputies, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount,
       min(accrual_year) AS first_year, max(accrual_year) AS last_year
FROM ({_FACT}) f
WHERE starts_with(supplier_id, 'J') AND NOT EXISTS (SELECT 1 FROM ({_COMPANY}) c WHERE c.company_id = f.supplier_id)
GROUP BY supplier_id
"""

SUPPLIER_CAPITAL_RATIO_SQL = f"""
WITH cap AS (SELECT {sql.company_key("NULLIF(cnpj_root, '')")} AS supplier_id, max({sql.decimal_comma("NULLIF(capital_text, '')")}) AS capital
             FROM company_register GROUP BY 1),
     rec AS (SELECT supplier_id, CAST(sum(net_amount) AS DECIMAL(28,2)) AS received FROM ({_FACT}) WHERE supplier_id IS NOT NULL GROUP BY 1)
SELECT rec.supplier_id, capital, received, CASE WHEN capital <> 0 THEN CAST(received AS DOUBLE) / capital END AS ratio
FROM rec JOIN cap ON rec.supplier_id = cap.supplier_id
WHERE cap.supplier_id IS NOT NULL AND capital IS NOT NULL
  AND ((capital > 0 AND CAST(received AS DOUBLE) > {CAPITAL_MULTIPLE} * capital) OR (capital = 0 AND received > 0))
"""

SUPPLIER_NAME_VARIANTS_SQL = f"""
WITH l AS (SELECT {sql.supplier_key('cnpjCPF')} AS supplier_id, fornecedor AS raw,
                  regexp_replace(regexp_replace(regexp_replace(strip_accents(upper(fornecedor)), '[\\s\\p{{Z}}]+', ' ', 'g'),
                                                '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '\\.$', '') AS norm
           FROM claim_records WHERE {sql.NON_SENTINEL} AND cnpjCPF IS NOT NULL AND fornecedor IS NOT NULL),
     per_norm AS (SELECT supplier_id, norm, count(*) AS n FROM l GROUP BY ALL)
SELECT supplier_id, (SELECT count(DISTINCT raw) FROM l WHERE l.supplier_id = p.supplier_id) AS raw_names,
       count(*) AS normalized_names, arg_min_null(norm, (-n, norm)) AS canonical_name, CAST(sum(n) AS BIGINT) AS lines
FROM per_norm p GROUP BY supplier_id
"""

REGISTER_ROOT_CONFLICTS_SQL = f"""
SELECT company_id, count(*) AS records, count(DISTINCT corporate_name) AS names, count(DISTINCT capital) AS capitals,
       count(DISTINCT shard) AS shards
FROM (SELECT {sql.company_key("NULLIF(cnpj_root, '')")} AS company_id, corporate_name,
             {sql.decimal_comma("NULLIF(capital_text, '')")} AS capital, shard FROM company_register)
WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 2
"""

SPEND_BY_COMPANY_SIZE_SQL = f"""
WITH sizes AS (SELECT {sql.company_key("NULLIF(cnpj_root, '')")} AS k, min({sql.digits_int('size_code')}) AS size
               FROM company_register GROUP BY 1 HAVING k IS NOT NULL)
SELECT coalesce(CASE s.size WHEN 1 THEN 'micro' WHEN 3 THEN 'small' WHEN 5 THEN 'other' END, 'unknown') AS size_class,
       f.accrual_year, count(*) AS fact_rows, count(DISTINCT f.supplier_id) AS suppliers,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_amount
FROM ({_FACT}) f LEFT JOIN sizes s ON f.supplier_id = s.k
WHERE starts_with(f.supplier_id, 'J')
GROUP BY ALL
"""

EXPENSE_WITH_COMPANY_SQL = f"""
SELECT f.*, c.company_name, c.company_classification
FROM ({_FACT}) f LEFT JOIN ({lake_jobs.COMPANY_DIM_SQL}) c ON f.supplier_id = c.company_id
"""

SPEND_BY_LEGAL_FORM_SQL = f"""
WITH labels AS (SELECT company_id, min(company_classification) AS label FROM ({lake_jobs.COMPANY_DIM_SQL}) GROUP BY 1)
SELECT coalesce(l.label, '{UNKNOWN_FORM}') AS company_classification, f.accrual_year, count(*) AS fact_rows,
       count(DISTINCT f.supplier_id) AS suppliers, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_amount
FROM ({_FACT}) f LEFT JOIN labels l ON f.supplier_id = l.company_id
WHERE starts_with(f.supplier_id, 'J')
GROUP BY ALL
"""
