"""Supplier and company keys.

The claims carry the supplier's tax id masked as ``NNN.NNN.NNN/NNNN-N``. A
person's 11-digit id leaves the 15th character blank in that mask, so the key
is positional:

- person: ``F`` + characters 1-3, 5-7 and 9-11, the nine base digits;
- company: ``J0`` + characters 1-3, 5-7 and 9-10, the 8-digit company root.

The key is not validated: any other mask still gets a key by the same
offsets, NULL gives NULL and ``""`` gives ``J0``. The register's root, padded
to eight digits behind ``J0``, gives the matching company key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_person_tax_id(c: Column | str) -> Column:
    """True when the 15th character of the masked tax id is blank: a person's id in the company mask."""
    return F.substring(_c(c), 15, 1) == " "


def supplier_key(c: Column | str) -> Column:
    """Positional supplier key of a raw supplier tax id text."""
    c = _c(c)
    person = F.concat(F.lit("F"), F.substring(c, 1, 3), F.substring(c, 5, 3), F.substring(c, 9, 3))
    company = F.concat(F.lit("J0"), F.substring(c, 1, 3), F.substring(c, 5, 3), F.substring(c, 9, 2))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_person_tax_id(c), person).otherwise(company)


def supplier_kind(key: Column | str) -> Column:
    """'person' for F keys, 'company' for J keys, NULL for NULL."""
    key = _c(key)
    return F.when(key.startswith("F"), F.lit("person")).when(key.startswith("J"), F.lit("company"))


def company_key(root: Column | str) -> Column:
    """``J0`` + the register root as an integer, zero-padded and cut to 8.

    NULL or empty roots, and roots that are not all digits, give NULL. Roots
    that lost their leading zeros get them back; longer roots keep the first
    eight characters.
    """
    root = _c(root)
    as_integer = F.regexp_replace(root, r"^0+(?=[0-9])", "")
    return F.when(root.rlike(r"^[0-9]+$"), F.concat(F.lit("J0"), F.lpad(as_integer, 8, "0")))
