"""Column helpers: keys, parsing, text normalisation and tax-id checks."""

from spendlake.functions.keys import company_key, is_person_tax_id, supplier_key, supplier_kind
from spendlake.functions.parsing import (
    cp1252_from_latin1,
    decimal_comma,
    decode_cp1252,
    digits_int,
    digits_long,
    issue_time,
    money,
    null_if_empty,
    whole_number_int,
    whole_number_long,
)
from spendlake.functions.text import category, collapse_blanks, normalized_name, strip_accents, strip_blanks
from spendlake.functions.taxid import only_digits, tax_id_kind, tax_id_valid

__all__ = [
    "category",
    "collapse_blanks",
    "company_key",
    "cp1252_from_latin1",
    "decimal_comma",
    "decode_cp1252",
    "digits_int",
    "digits_long",
    "is_person_tax_id",
    "issue_time",
    "money",
    "normalized_name",
    "null_if_empty",
    "only_digits",
    "strip_accents",
    "strip_blanks",
    "supplier_key",
    "supplier_kind",
    "tax_id_kind",
    "tax_id_valid",
    "whole_number_int",
    "whole_number_long",
]
