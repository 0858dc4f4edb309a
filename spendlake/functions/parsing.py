"""Parsing helpers for raw text fields: numbers, money, issue times, charsets.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation. Bad input gives NULL instead of an error, which matters with
ANSI mode on: a plain cast of ``""`` to a number raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import MONEY

_DIGITS = r"^[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted issue-time spellings: date only, or date and time joined by 'T' or a blank.
_ISSUE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_int(c: Column | str) -> Column:
    """Text of digits as int; NULL for NULL, empty, signed or non-digit text."""
    c = _c(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def digits_long(c: Column | str) -> Column:
    """Text of digits as bigint (leading zeros are lost); NULL otherwise."""
    c = _c(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def whole_number_int(c: Column | str) -> Column:
    """A number or numeric text as int when it is a whole number, else NULL."""
    c = F.trim(_c(c).cast("string"))
    d = F.when(c.rlike(_NUMBER), c.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def whole_number_long(c: Column | str) -> Column:
    """A number or numeric text as bigint when it is a whole number, else NULL."""
    c = F.trim(_c(c).cast("string"))
    d = F.when(c.rlike(_NUMBER), c.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def money(c: Column | str) -> Column:
    """A claim amount rounded half up to cents as decimal(18,2).

    Doubles are converted through their shortest decimal text, so 1.005 gives
    1.01. Numeric text is accepted too; anything else, or an amount that does
    not fit, gives NULL.
    """
    c = _c(c)
    return c.try_cast(MONEY)


def text_money(c: Column | str) -> Column:
    """Money from text that must look like a number (no exponent words)."""
    c = F.trim(_c(c))
    return F.when(c.rlike(_NUMBER), c.try_cast(MONEY))


def decimal_comma(c: Column | str) -> Column:
    """Share capital written with a decimal comma, as a double.

    Every comma becomes a dot; text that is then not a plain number gives
    NULL, so ``1000,50`` is 1000.5 and ``1.234,50`` is NULL.
    """
    t = F.translate(_c(c), ",", ".")
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def issue_time(c: Column | str) -> Column:
    """Issue-time text as timestamp_ntz.

    Accepts ``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-dd`` (midnight); impossible dates and any other text give NULL.
    Zoneless, so daylight-saving gaps of the session zone never shift it.
    """
    c = _c(c)
    with_time = F.length(c) == 19

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).cast("int")

    zero = F.lit(0)
    return F.when(
        c.rlike(_ISSUE_TIME),
        F.try_make_timestamp_ntz(
            part(1, 4),
            part(6, 2),
            part(9, 2),
            F.when(with_time, part(12, 2)).otherwise(zero),
            F.when(with_time, part(15, 2)).otherwise(zero),
            F.when(with_time, part(18, 2)).otherwise(zero),
        ),
    )


# Windows-1252 assigns printable characters to most bytes 0x80-0x9F, where
# ISO-8859-1 has C1 controls. The mapping comes from Python's codec; bytes
# that Windows-1252 leaves undefined keep their ISO-8859-1 meaning.
_C1_LATIN1 = "".join(chr(b) for b in range(0x80, 0xA0))
_C1_CP1252 = "".join(
    bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0)
)


def decode_cp1252(c: Column | str) -> Column:
    """Decode Windows-1252 bytes (binary column) to text.

    Spark's ``decode`` accepts only standard charsets without a session
    change, so decode as ISO-8859-1, which maps each byte to the code point
    of the same value, then translate the 0x80-0x9F range.
    """
    return cp1252_from_latin1(F.decode(_c(c), "ISO-8859-1"))


def cp1252_from_latin1(c: Column | str) -> Column:
    """Fix text that was decoded as ISO-8859-1 but written as Windows-1252."""
    return F.translate(_c(c), _C1_LATIN1, _C1_CP1252)


def next_month_start(year: Column | str, month: Column | str) -> Column:
    """Midnight starting the first day of the month after (year, month), as
    timestamp_ntz; NULL for an impossible month."""
    y, m = _c(year), _c(month)
    zero = F.lit(0)
    return F.when(
        m.between(1, 12),
        F.try_make_timestamp_ntz(y + F.when(m == 12, 1).otherwise(0), m % 12 + 1, F.lit(1), zero, zero, zero),
    )


def null_if_empty(c: Column | str) -> Column:
    """The text, or NULL when it is the empty string."""
    c = _c(c)
    return F.when(c != "", c)
