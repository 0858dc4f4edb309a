"""SQL fragments (DuckDB dialect) that state the lake's column rules.

They mirror :mod:`spendlake.functions` and are used by the SQL constants
beside each job, which describe what the job returns over the staged tables
registered as views under their names. Dialect notes: ``||`` propagates
NULL like Spark's ``concat``; weekday is ``isodow - 1``; doubles are turned
into cents through their shortest text, as Spark's decimal cast does.
"""

from __future__ import annotations

_ISSUE_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_BLANK = r"[\s\p{Z}]"


def money(x: str) -> str:
    """Cents, half up, from a double's shortest text."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(18,2))"


def money_sum(x: str) -> str:
    """Sum of cents as ``DECIMAL(28,2)``."""
    return f"CAST(SUM({money(x)}) AS DECIMAL(28,2))"


def issue_time(s: str) -> str:
    """Issue-time text as a timestamp for the three accepted spellings, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({s}, '{_ISSUE_TIME_RE}') THEN "
        f"try_strptime({s}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
    )


def supplier_key(c: str) -> str:
    """Positional supplier key of a tax-id text."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN substr({c}, 15, 1) = ' ' THEN 'F' || substr({c}, 1, 3) || substr({c}, 5, 3) || substr({c}, 9, 3) "
        f"ELSE 'J0' || substr({c}, 1, 3) || substr({c}, 5, 3) || substr({c}, 9, 2) END"
    )


def digits_int(c: str, type_: str = "INTEGER") -> str:
    """Digits-only text as an integer type, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS {type_}) END"


def category(c: str) -> str:
    """Category with outer blanks removed, upper case."""
    return f"upper(regexp_replace({c}, '^{_BLANK}+|{_BLANK}+$', '', 'g'))"


def collapse_blanks(c: str) -> str:
    """Upper case with outer blanks removed and inner runs made one blank."""
    return f"upper(regexp_replace({category(c)}, '{_BLANK}+', ' ', 'g'))"


def company_key(root: str) -> str:
    """``J0`` + the register root as an integer padded to eight."""
    return (
        f"CASE WHEN regexp_full_match({root}, '[0-9]+') THEN "
        f"'J0' || lpad(regexp_replace({root}, '^0+([0-9])', '\\1'), 8, '0') END"
    )


def decimal_comma(c: str) -> str:
    """Capital written with a decimal comma as a double, else NULL."""
    t = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def next_month_start(y: str, m: str) -> str:
    """Midnight on the first day of the month after (year, month)."""
    return f"make_timestamp({y} + CASE WHEN {m} = 12 THEN 1 ELSE 0 END, {m} % 12 + 1, 1, 0, 0, 0)"


NON_SENTINEL = "idDocumento <> 0"


def check_digit(d: str, weights: tuple[int, ...]) -> str:
    """Modulo-11 check digit of the digits under ``weights``."""
    total = " + ".join(f"CAST(substr({d}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def epoch_seconds(t: str) -> str:
    """Seconds since 1970 of a timestamp."""
    return f"epoch({t})"


def tax_id_ok(c: str, cnpj: tuple[tuple[int, ...], tuple[int, ...]], cpf: tuple[tuple[int, ...], tuple[int, ...]]) -> str:
    """Text has a company or person mask and valid check digits."""
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    company = (
        f"{check_digit(d, cnpj[0])} = CAST(substr({d}, 13, 1) AS INTEGER) AND "
        f"{check_digit(d, cnpj[1])} = CAST(substr({d}, 14, 1) AS INTEGER)"
    )
    person = (
        f"{check_digit(d, cpf[0])} = CAST(substr({d}, 10, 1) AS INTEGER) AND "
        f"{check_digit(d, cpf[1])} = CAST(substr({d}, 11, 1) AS INTEGER)"
    )
    return (
        f"coalesce((regexp_full_match({c}, '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}/[0-9]{{4}}-[0-9]') "
        f"OR regexp_full_match({c}, '[0-9]{{3}}\\.[0-9]{{3}}\\.[0-9]{{3}}/[0-9]{{2}}  - ')) AND "
        f"CASE length({d}) WHEN 14 THEN {company} WHEN 11 THEN {person} ELSE false END, false)"
    )


_NUMBER_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _claim_field(name: str, kind: str) -> str:
    text = f"json_extract_string(e, '$.{name}')"
    trimmed = f"trim({text})"
    number = f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_TEXT}') THEN TRY_CAST({trimmed} AS DECIMAL(38,18)) END"
    if kind == "int":
        return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END AS {name}"
    if kind == "long":
        return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS BIGINT) END AS {name}"
    if kind == "money":
        return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_TEXT}') THEN TRY_CAST({trimmed} AS DECIMAL(18,2)) END AS {name}"
    return f"{text} AS {name}"


def claims_from_documents(documents: str, fields: list[tuple[str, str]], keep: tuple[str, ...] = ()) -> str:
    """Claim elements of the loadable documents of relation ``documents``:
    the body is one JSON object whose ``dados`` is an array; elements that
    are objects give one row each, every field read from its text."""
    kept = "".join(f"{k}, " for k in keep)
    return f"""
WITH docs AS (SELECT * FROM {documents}
              WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.dados') = 'ARRAY'),
     elements AS (SELECT {kept}unnest(json_extract(body, '$.dados[*]')) AS e FROM docs)
SELECT {kept}{', '.join(_claim_field(n, k) for n, k in fields)}
FROM elements WHERE json_type(e) = 'OBJECT'
"""


# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F; their
# characters come from Python's codec, the rest map to the same code point.
_CP1252_HIGH = {
    f"{b:02X}": bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0)
}


def cp1252_text(blob: str) -> str:
    """Windows-1252 bytes decoded to text, byte by byte."""
    digits = "0123456789ABCDEF"
    code = f"((position(substr(x, 1, 1) IN '{digits}') - 1) * 16 + position(substr(x, 2, 1) IN '{digits}') - 1)"
    high = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in _CP1252_HIGH.items() if v != "'") + "}"
    return (
        f"array_to_string(list_transform(regexp_extract_all(hex({blob}), '..'), "
        f"lambda x: coalesce({high}[x], chr(CAST({code} AS INTEGER)))), '')"
    )
