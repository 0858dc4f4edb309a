"""Text normalisation for categories, names and travel legs."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def category(c: Column | str) -> Column:
    """Expense category with spellings merged: outer blanks removed, upper case.

    Accents are kept, so ``Combustível`` and ``COMBUSTÍVEL`` merge but
    ``COMBUSTIVEL`` stays apart.
    """
    return F.upper(strip_blanks(c))


def collapse_blanks(c: Column | str) -> Column:
    """Trim, upper-case and collapse inner runs of white space to one blank."""
    return F.upper(F.regexp_replace(strip_blanks(c), r"(?U)\s+", " "))


@cache
def _accent_table() -> tuple[str, str]:
    """Every precomposed character that is one base letter with accents, and
    those letters, from the Unicode database."""
    src, dst = [], []
    for ch in map(chr, range(0x00C0, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """Drop accents: map precomposed letters to their base, then drop any
    remaining combining marks."""
    return F.regexp_replace(F.translate(_c(c), *_accent_table()), r"\p{M}+", "")


def normalized_name(c: Column | str) -> Column:
    """Supplier name for comparison: upper case, no accents, single blanks,
    no outer blanks, no final period."""
    t = strip_accents(F.upper(_c(c)))
    t = strip_blanks(F.regexp_replace(t, r"(?U)\s+", " "))
    return F.regexp_replace(t, r"\.$", "")
