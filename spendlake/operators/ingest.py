"""Typing raw inputs into the typed layer.

- :func:`claims_from_documents`: delivered JSON claim documents, one row per
  claim element, with the 31 fields typed. Every leaf is first taken as text,
  so quoted and unquoted numbers load alike.
- :func:`document_problems`: the documents that cannot be loaded and why.
- :func:`companies`: register records with named and typed fields.
- :func:`legal_forms`: the legal-form lookup with decoded labels.

A document is valid only when its whole body is one JSON value: the body is
parsed inside an array followed by a marker, so trailing text or a second
value makes it invalid. Values are read from a copy of the body in which every
string and number is a string that starts with a mark. So numbers keep their
text (``1.10`` stays ``1.10``), and text that looks like an object isn't taken
for one. Documents can be as long as a Spark value may be (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.parsing import (
    decimal_comma,
    decode_cp1252,
    digits_int,
    null_if_empty,
    text_money,
    whole_number_int,
    whole_number_long,
)
from spendlake.schemas import (
    CLAIM_FIELDS,
    CLAIM_INT_FIELDS,
    CLAIM_LONG_FIELDS,
    CLAIM_MONEY_FIELDS,
)

_END_MARK = "~spendlake-end-of-document~"
_LEAF_MARK = "="
#: Up to the next string or number: what lies between, then either of them.
_LEAF = r'''(?s)\G([^"0-9-]*+)(?:"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9][0-9.eE+-]*+))'''
_STRING = r'''(?s)\G([^"]*+)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'''
_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def complete(body: Column) -> Column:
    """Whether the body is exactly one complete JSON value."""
    items = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]')), "array<string>", _JSON_ONLY)
    return F.coalesce((F.size(items) == 2) & (items[1] == F.lit(_END_MARK)), F.lit(False))


def with_marked_leaves(body: Column, numbers: bool = True) -> Column:
    """The JSON text with each string and number as a string that starts with
    the mark; without ``numbers``, these stay as they are."""
    if not numbers:
        return F.regexp_replace(body, _STRING, f'$1"{_LEAF_MARK}$2"')
    return F.regexp_replace(body, _LEAF, f'$1"{_LEAF_MARK}$2$3"')


def _claim_list(body: Column, numbers: bool = True) -> Column:
    """JSON text of the document's ``dados`` value with marked leaves; NULL if there is none."""
    marked = with_marked_leaves(body, numbers)
    name = f"{_LEAF_MARK}dados"
    return F.when(body.rlike(r"^\s*\{"), F.from_json(marked, f"`{name}` string", _JSON_ONLY)[name])


def documents_with_reason(documents: DataFrame) -> DataFrame:
    """All document columns plus ``reason`` (NULL for loadable documents)."""
    body = F.col("body")
    claims = _claim_list(body)
    return documents.withColumn(
        "reason",
        F.when(~complete(body), F.lit("unparseable"))
        .when(claims.isNull(), F.lit("no_dados"))
        .when(~claims.startswith("["), F.lit("not_array"))
        .when(claims == "[]", F.lit("empty")),
    )


def document_problems(documents: DataFrame) -> DataFrame:
    """One row per delivered document that cannot be loaded: ``file_name``,
    ``received_at`` and ``reason``, the first of ``unparseable``, ``no_dados``,
    ``not_array`` and ``empty`` that applies."""
    return documents_with_reason(documents).where(F.col("reason").isNotNull()).select("file_name", "received_at", "reason")


def _typed_field(element: Column, name: str) -> Column:
    value = element[_LEAF_MARK + name]
    text = F.when(value.startswith(_LEAF_MARK), F.substring(value, 2, 2**31 - 1)).when(value.isin("true", "false"), value)
    if name in CLAIM_INT_FIELDS:
        return whole_number_int(text).alias(name)
    if name in CLAIM_LONG_FIELDS:
        return whole_number_long(text).alias(name)
    if name in CLAIM_MONEY_FIELDS:
        return text_money(text).alias(name)
    return text.alias(name)


def claim_elements(documents: DataFrame, keep: tuple[str, ...] = (), numbers: bool = True) -> DataFrame:
    """``element``, the JSON text with marked leaves (strings, and ``numbers`` too),
    for each claim element that is a JSON object, of every loadable document."""
    claims = F.when(complete(F.col("body")), _claim_list(F.col("body"), numbers))
    listed = F.when(claims.startswith("["), F.from_json(claims, "array<string>", _JSON_ONLY))
    return documents.select(*keep, F.explode(listed).alias("element")).where(F.col("element").startswith("{"))


def element_fields(element: Column, names: tuple[str, ...]) -> Column:
    """The named fields of an element, as a struct of marked text."""
    return F.from_json(element, ", ".join(f"`{_LEAF_MARK}{name}` string" for name in names), _JSON_ONLY)


def typed_claims(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed claim lines of :func:`claim_elements`."""
    parsed = elements.select(*keep, element_fields(F.col("element"), CLAIM_FIELDS).alias("_claim"))
    return parsed.select(*keep, *[_typed_field(F.col("_claim"), name) for name in CLAIM_FIELDS])


def claims_from_documents(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed claim lines of every loadable document, one per claim element
    that is a JSON object. ``keep`` names document columns to carry along
    (for example ``file_name``). No filtering or deduplication."""
    return typed_claims(claim_elements(documents, keep), keep)


def field_drift(documents: DataFrame) -> DataFrame:
    """Which fields the claim elements of the documents have, and of what kind their values are.

    One row per field name found, and one for each of the 31 known fields: whether
    it is ``expected``, elements with and without it (``present``, ``missing``), the present
    ones by kind (``nulls``, ``texts``, ``numbers``, ``others``), the deliveries that have it
    (``documents``) and when the first of them came. Of a name repeated within an element, the last value counts."""
    delivered = documents.withColumn("delivery", F.monotonically_increasing_id())
    elements = claim_elements(delivered, ("delivery", "received_at"), numbers=False)
    entries = F.map_entries(F.from_json("element", "map<string,string>", _JSON_ONLY))
    fields = elements.select("delivery", "received_at", entries.alias("fields"))
    names = F.transform("fields", lambda e: e["key"])
    last = F.filter("fields", lambda e, i: ~F.exists(F.slice("fields", i + 2, F.size("fields")), lambda later: later["key"] == e["key"]))
    once = F.when(F.size(F.array_distinct(names)) == F.size("fields"), F.col("fields")).otherwise(last)
    # A field without a name stands for the element itself, so one pass counts these too.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    values = fields.select("delivery", "received_at", F.explode(F.concat(once, itself)).alias("field")).select("delivery", "received_at", "field.*")
    value = F.col("value")
    text, number = value.startswith(_LEAF_MARK), value.rlike("^-?[0-9]")
    kinds = {"present": F.lit(True), "nulls": value.isNull(), "texts": text, "numbers": number, "others": ~text & ~number}
    of_delivery = values.groupBy("key", "delivery", "received_at").agg(*[F.count_if(c).alias(k) for k, c in kinds.items()])
    found = of_delivery.groupBy(F.substring("key", 2, 2**31 - 1).alias("field")).agg(
        *[F.sum(k).alias(k) for k in kinds], F.count(F.lit(1)).alias("documents"), F.min("received_at").alias("first_received")
    )
    known = documents.sparkSession.createDataFrame([(name, True) for name in CLAIM_FIELDS], "name string, expected boolean")
    counts = [*kinds, "documents"]
    every = found.where("field IS NOT NULL").join(known, F.col("field") == F.col("name"), "full")
    total = F.coalesce(found.where("field IS NULL").select("present").scalar(), F.lit(0))
    filled = every.select(
        F.coalesce("field", "name").alias("field"),
        F.coalesce("expected", F.lit(False)).alias("expected"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        "first_received",
    )
    return filled.select("field", "expected", "present", (total - F.col("present")).alias("missing"), *counts[1:], "first_received")


def companies(register: DataFrame) -> DataFrame:
    """Typed register records: the seven positional fields named, codes as
    int, share capital parsed from its decimal comma; empty text is NULL."""
    return register.select(
        null_if_empty("cnpj_root").alias("cnpjBasico"),
        null_if_empty("corporate_name").alias("razaoSocial"),
        digits_int("legal_form_code").alias("codigoNatureza"),
        digits_int("role_code").alias("qualificacaoResponsavel"),
        decimal_comma(null_if_empty("capital_text")).alias("capitalSocial"),
        digits_int("size_code").alias("porte"),
        null_if_empty("federal_body").alias("enteFederativoRsponsavel"),
    )


def legal_forms(lookup: DataFrame) -> DataFrame:
    """Typed legal forms: ``codigoNatureza`` int and ``descricaoNatureza``.

    Accepts the lookup with Windows-1252 bytes (``label_cp1252``) or with
    already decoded text (``label``, as read by the CSV reader)."""
    if "label_cp1252" in lookup.columns:
        label = decode_cp1252("label_cp1252")
    else:
        label = F.col("label")
    return lookup.select(digits_int("code").alias("codigoNatureza"), label.alias("descricaoNatureza"))
