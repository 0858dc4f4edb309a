"""Brazilian tax-id check digits (CNPJ for companies, CPF for persons).

Both use the modulo-11 rule: a check digit is 11 minus the remainder of a
weighted digit sum divided by 11, or 0 when that remainder is below 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the company id's two check digits (over digits 1-12, then 1-13).
CNPJ_WEIGHTS_1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
# Weights of the person id's two check digits (10 down to 2, then 11 down to 2).
CPF_WEIGHTS_1 = tuple(range(10, 1, -1))
CPF_WEIGHTS_2 = tuple(range(11, 1, -1))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def only_digits(c: Column | str) -> Column:
    """The text with every non-digit removed (NULL stays NULL)."""
    return F.regexp_replace(_c(c), "[^0-9]", "")


def _digit(d: Column, pos: int) -> Column:
    # Code point minus that of '0': no parsing, so the expression stays small
    # enough for whole-stage code generation.
    return F.ascii(F.substring(d, pos, 1)) - 48


def _weighted(d: Column, weights: tuple[int, ...]) -> Column:
    return sum((_digit(d, i + 1) * w for i, w in enumerate(weights)), F.lit(0))


def _from_sum(total: Column) -> Column:
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def _check_digit(d: Column, weights: tuple[int, ...]) -> Column:
    return _from_sum(_weighted(d, weights))


def tax_id_kind(digits: Column | str) -> Column:
    """'company' for 14 digits, 'person' for 11, otherwise 'invalid' (NULL included)."""
    d = _c(digits)
    n = F.length(d)
    return F.when(n == 14, "company").when(n == 11, "person").otherwise("invalid")


def tax_id_valid(digits: Column | str) -> Column:
    """Check digits hold; false for lengths other than 11 or 14, NULL for NULL."""
    d = _c(digits)
    n = F.length(d)
    company = (_check_digit(d, CNPJ_WEIGHTS_1) == _digit(d, 13)) & (_check_digit(d, CNPJ_WEIGHTS_2) == _digit(d, 14))
    person = (_check_digit(d, CPF_WEIGHTS_1) == _digit(d, 10)) & (_check_digit(d, CPF_WEIGHTS_2) == _digit(d, 11))
    return F.when(d.isNull(), F.lit(None).cast("boolean")).when(n == 14, company).when(n == 11, person).otherwise(F.lit(False))


def with_tax_id_validity(df: DataFrame, digits: str, out: str) -> DataFrame:
    """``df`` plus boolean column ``out``: the check digits of ``digits``
    hold (as :func:`tax_id_valid`).

    Computed in stages (weighted sums, then the verdict) so each generated
    method stays small enough for the JVM to compile; one expression holding
    all four sums runs many times slower."""
    d = F.col(digits)
    n = F.length(d)
    sums = df.select(
        "*",
        F.when(n == 14, _weighted(d, CNPJ_WEIGHTS_1)).alias("_s1"),
        F.when(n == 14, _weighted(d, CNPJ_WEIGHTS_2)).alias("_s2"),
        F.when(n == 11, _weighted(d, CPF_WEIGHTS_1)).alias("_p1"),
        F.when(n == 11, _weighted(d, CPF_WEIGHTS_2)).alias("_p2"),
    )
    company = (_from_sum(F.col("_s1")) == _digit(d, 13)) & (_from_sum(F.col("_s2")) == _digit(d, 14))
    person = (_from_sum(F.col("_p1")) == _digit(d, 10)) & (_from_sum(F.col("_p2")) == _digit(d, 11))
    verdict = (
        F.when(d.isNull(), F.lit(None).cast("boolean"))
        .when(n == 14, company)
        .when(n == 11, person)
        .otherwise(F.lit(False))
    )
    return sums.select("*", verdict.alias(out)).drop("_s1", "_s2", "_p1", "_p2")


def has_check_digits(digits: Column) -> Column:
    """As :func:`tax_id_valid`, in one expression small enough to be computed for every row of a table."""
    values = F.transform(F.split(digits, ""), lambda c: F.ascii(c) - 48)

    def holds(weights: tuple[int, ...], place: int) -> Column:
        products = F.zip_with(F.slice(values, 1, len(weights)), F.array(*map(F.lit, weights)), lambda v, w: v * w)
        return _from_sum(F.aggregate(products, F.lit(0), lambda total, p: total + p)) == F.get(values, F.lit(place - 1))

    company = holds(CNPJ_WEIGHTS_1, 13) & holds(CNPJ_WEIGHTS_2, 14)
    person = holds(CPF_WEIGHTS_1, 10) & holds(CPF_WEIGHTS_2, 11)
    n = F.length(digits)
    return F.when(n == 14, company).when(n == 11, person).when(n.isNotNull(), F.lit(False))
