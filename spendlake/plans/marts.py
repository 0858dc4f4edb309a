"""Tables for readers outside the data team: a flat expense table for analysts
and a public release that names no natural person among the suppliers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.taxid import only_digits
from spendlake.operators import star
from spendlake.plans.lake_jobs import claims, companies, published
from spendlake.schemas import TableSpec

_HASH_BLOCK = 64


def _company_id(tax_id: str) -> Column:
    digits = only_digits(tax_id)
    return F.when(F.length(digits) == 14, F.concat(F.lit("J0"), F.substring(digits, 1, 8)))


def _by_year(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return published(spark, df, TableSpec(name, df.schema, partition_by="accrual_year"), name)


def expense_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Each expense once, with its deputy, calendar parts and the supplier's
    registered name and legal form, stored by accrual year. Where lines or
    register records differ, the smallest text counts."""
    names = {"deputy_name": "nomeParlamentar", "deputy_party": "siglaPartido", "deputy_state": "siglaUF", "typed_name": "fornecedor"}
    sums = star.receipt_sums(claims(spark, folder), *[F.min(c).alias(name) for name, c in names.items()])
    expenses = star.fact_from_sums(sums, keep=("cnpjCPF", *names)).withColumn("company_id", _company_id("cnpjCPF"))
    registered = companies(spark, folder).groupBy("company_id").agg(
        F.min("company_name").alias("company_name"), F.min("company_classification").alias("company_classification")
    )
    # Dealt out anew after the sums: adaptive execution can then split the rows of a very common supplier.
    registered = registered.where("company_id IS NOT NULL").withColumn("found", F.lit(True)).repartition("company_id")
    mart = expenses.join(registered, "company_id", "left").select(
        *star.FACT_COLUMNS,
        "deputy_name",
        "deputy_party",
        "deputy_state",
        "company_id",
        F.coalesce("found", F.lit(False)).alias("in_register"),
        F.coalesce("company_name", "typed_name").alias("supplier_name"),
        "company_classification",
        F.hour("receipt_time").alias("hour"),
        F.weekofyear("receipt_time").alias("week"),
        F.weekday("receipt_time").alias("weekday"),
    )
    return _by_year(spark, mart, "expense_mart")


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``text`` in lowercase hex. The query plan holds the key,
    so plans and event logs of such a job are as secret as the key."""
    key = (hashlib.sha256(secret).digest() if len(secret) > _HASH_BLOCK else secret).ljust(_HASH_BLOCK, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), text.cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), F.unhex(inner)), 256)


def public_expense_release(spark: SparkSession, folder: str, secret: bytes) -> DataFrame:
    """The expense fact without supplier keys, stored by accrual year:
    companies by their id, persons by a pseudonym that stays the same under
    one ``secret`` and that nobody without it can trace to a tax id."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    expenses = star.fact_from_sums(star.receipt_sums(claims(spark, folder)), keep=("cnpjCPF",))
    digits = only_digits("cnpjCPF")
    release = expenses.select(
        *[c for c in star.FACT_COLUMNS if c != "supplier_id"],
        _company_id("cnpjCPF").alias("company_id"),
        F.when(F.length(digits) == 11, keyed_hash(digits, secret)).alias("person_token"),
    )
    return _by_year(spark, release, "expense_release")
