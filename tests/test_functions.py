"""Column helpers on small made-up values, including odd ones, evaluated by Spark with ANSI mode on and off."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import (
    clamp_negative,
    clean_tax_id,
    coerce_key,
    fill_blank_name,
    format_brl,
    is_valid_tax_id,
    parse_date,
    parse_decimal_comma,
    parse_grouped_decimal,
    quarter_from_name,
    tax_id_status,
    validate_quarter_text,
    validate_year_text,
    year_from_name,
)


def values(spark, items, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in items], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_clean_tax_id(spark, ansi):
    got = values(spark, ["11.222.333/0001-81", "191", None, "112223330001810", ""], clean_tax_id)
    assert got == ["11222333000181", "00000000000191", None, "112223330001810", "00000000000000"]


def test_tax_id_check_digits(spark, ansi):
    valid = ["11222333000181", "11444777000161", "00000000000191", "00000000000000"]
    invalid = ["11222333000182", "11111111111111", "112223330001810", "1122233300018a"]
    assert values(spark, valid + invalid, is_valid_tax_id) == [True] * 4 + [False] * 4
    assert values(spark, ["11222333000181", "11222333000182", None], tax_id_status) == [
        "Válido",
        "Inconsistente",
        None,
    ]


def test_coerce_key(spark, ansi):
    got = values(spark, ["000477", "12.7", "12.999", "abc", None, "", "310042.0", "99999999999"], coerce_key)
    assert got == [477, 12, 12, 0, 0, 0, 310042, 0]


def test_parse_decimal_comma_and_clamp(spark, ansi):
    got = values(spark, ["1234,56", "1234.56", "1.234,56", "-5,00", "n/d", None, "R$ 10,00"], parse_decimal_comma)
    assert got == [Decimal("1234.56"), Decimal("1234.56"), 0, Decimal("-5.00"), 0, 0, 0]
    clamped = values(spark, ["-5,00", "7,10"], lambda c: clamp_negative(parse_decimal_comma(c)))
    assert clamped == [0, Decimal("7.10")]


def test_parse_grouped_decimal(spark, ansi):
    got = values(spark, ["1.234,56", "1234.56", "abc", None, " 2.025 "], parse_grouped_decimal)
    assert got == [Decimal("1234.56"), Decimal("123456.00"), 0, 0, Decimal("2025.00")]


def test_parse_date(spark, ansi):
    import datetime

    got = values(spark, ["2020-01-31", "31/01/2020", "2020-13-01", "2024-02-30", "2020/01/31", None], parse_date)
    assert got == [datetime.date(2020, 1, 31), datetime.date(2020, 1, 31), None, None, None, None]


def test_period_from_name(spark):
    names = ["1T2025.zip", "2024_4t.zip", "dados.zip", "20222T_demonstracoes_contabeis.zip"]
    assert values(spark, names, quarter_from_name) == ["1T", "N/A", "N/A", "2T"]
    assert values(spark, names, year_from_name) == ["2025", "2024", "N/A", "2022"]


def test_fill_blank_name(spark):
    assert values(spark, [None, "", " ", "ACME"], fill_blank_name) == [
        "Razão Social Não Informada",
        "Razão Social Não Informada",
        " ",
        "ACME",
    ]


def test_format_brl(spark):
    got = values(spark, [Decimal("1234567.125"), Decimal("-0.5"), Decimal("0")], format_brl, "decimal(18,3)")
    assert got == ["R$ 1.234.567,13", "-R$ 0,50", "R$ 0,00"]


def test_validate_period_texts(spark):
    assert values(spark, ["1T2025", "9T2025x", "1T", None], validate_quarter_text) == [
        "1T2025",
        "9T2025x",
        "Inconsistente",
        "Inconsistente",
    ]
    assert values(spark, ["2025", "20251", "25", None], validate_year_text) == ["2025", "20251", "Inconsistente", "Inconsistente"]
