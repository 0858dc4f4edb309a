import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from spendlake.functions import (
    company_key,
    decimal_comma,
    decode_cp1252,
    digits_long,
    issue_time,
    money,
    normalized_name,
    supplier_key,
    supplier_kind,
)
from spendlake.functions.taxid import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2, CPF_WEIGHTS_1, CPF_WEIGHTS_2, with_tax_id_validity


def _one_column(spark, values, type_, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_supplier_key_positions(spark):
    values = [
        "123.456.780/0010-0",
        "987.654.321/00  - ",
        "",
        None,
        "123.456.789-09",
        "12.345.678/0001-00",
        " 123.456.780/0010-0",
    ]
    got = _one_column(spark, values, "string", supplier_key)
    assert got == ["J012345678", "F987654321", "J0", None, "J012345678", "J012.45.78", "J0 12.45.7"]
    kinds = _one_column(spark, got, "string", supplier_kind)
    assert kinds == ["company", "person", "company", None, "company", "company", "company"]


def test_company_key_pads_and_cuts(spark):
    got = _one_column(spark, ["12345678", "42", "00000042", "123456789", "", None], "string", company_key)
    assert got == ["J012345678", "J000000042", "J000000042", "J012345678", None, None]


def test_issue_time_formats(spark):
    values = [
        "2017-01-01T10:20:30",
        "2017-01-01 10:20:30",
        "2017-01-01",
        "",
        None,
        "01/02/2017",
        "2017-02-30",
        "2017-1-5",
        "2017-01-01T24:00:00",
    ]
    got = _one_column(spark, values, "string", issue_time)
    t = dt.datetime(2017, 1, 1, 10, 20, 30)
    assert got == [t, t, dt.datetime(2017, 1, 1), None, None, None, None, None, None]


def test_issue_time_ignores_session_zone_gaps(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _one_column(spark, ["2017-10-15T00:00:00"], "string", lambda c: F.hour(issue_time(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [0]


def test_money_rounds_half_up(spark):
    assert _one_column(spark, [1.005, 2.675, -1.005, None], "double", money) == [
        Decimal("1.01"),
        Decimal("2.68"),
        Decimal("-1.01"),
        None,
    ]


def test_decimal_comma(spark):
    got = _one_column(spark, ["1000,50", "1.234,50", "0,00", "", None, "abc"], "string", decimal_comma)
    assert got == [1000.5, None, 0.0, None, None, None]


def test_digits_long_drops_zeros_and_rejects_text(spark):
    got = _one_column(spark, ["00000000123", "", None, "12a"], "string", digits_long)
    assert got == [123, None, None, None]


def test_cp1252_decoding(spark):
    text = "Associação – “Privada”"
    df = spark.createDataFrame([(bytearray(text.encode("cp1252")),)], "b binary")
    assert df.select(decode_cp1252("b")).first()[0] == text


def test_normalized_name(spark):
    got = _one_column(spark, ["  Comércio   de Peças Ltda. ", "ÁGUA\tSÃO JOSÉ"], "string", normalized_name)
    assert got == ["COMERCIO DE PECAS LTDA", "AGUA SAO JOSE"]


def _check(digits, weights):
    r = sum(int(d) * w for d, w in zip(digits, weights)) % 11
    return 0 if r < 2 else 11 - r


def _valid(digits):
    if digits is None:
        return None
    if len(digits) == 14:
        return _check(digits, CNPJ_WEIGHTS_1) == int(digits[12]) and _check(digits, CNPJ_WEIGHTS_2) == int(digits[13])
    if len(digits) == 11:
        return _check(digits, CPF_WEIGHTS_1) == int(digits[9]) and _check(digits, CPF_WEIGHTS_2) == int(digits[10])
    return False


def test_tax_id_check_digits_match_brute_force(spark):
    rng = random.Random(7)
    values = ["11222333000181", "52998224725", "52998224726", "123", "", None]
    for _ in range(300):
        n = rng.choice([11, 14])
        body = "".join(rng.choice("0123456789") for _ in range(n - 2))
        weights = (CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2) if n == 14 else (CPF_WEIGHTS_1, CPF_WEIGHTS_2)
        d1 = _check(body, weights[0])
        d2 = _check(body + str(d1), weights[1])
        good = body + str(d1) + str(d2)
        values.append(good if rng.random() < 0.5 else good[:-1] + str((int(good[-1]) + 1) % 10))
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in with_tax_id_validity(df, "d", "ok").select("ok").collect()]
    assert got == [_valid(v) for v in values]
    assert got[:3] == [True, True, False]


def test_whole_numbers_only_for_integer_fields(spark):
    from spendlake.functions import whole_number_int

    got = _one_column(spark, ["12", " 7 ", "1.0", "1.0000001", "1e2", "abc", "", None], "string", whole_number_int)
    assert got == [12, 7, 1, None, 100, None, None, None]


def test_accents_go_from_letters_of_every_block(spark):
    from spendlake.functions.text import strip_accents

    assert spark.range(1).select(strip_accents(F.lit("ẼÇÃO ấ Ώ e\u0301"))).first()[0] == "ECAO a Ω e"
