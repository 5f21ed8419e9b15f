"""Cleaning and parsing expressions on made-up values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import parse as P
from ledgerline.functions.dates import date_flags, date_key, date_parts
from ledgerline.functions.text import clean_phone, strip_chars, titlecase
from ledgerline.plans.silver import gender_code


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


def test_parse_mixed_date(spark):
    cases = {
        "1995-03-05": dt.date(1995, 3, 5),
        "05/03/1995": dt.date(1995, 3, 5),
        "3/7/1981": None,
        "31/02/2020": None,
        "19950305": None,
        None: None,
    }
    for raw, want in cases.items():
        assert _one(spark, P.parse_mixed_date, raw) == want, raw


def test_typed_text_parsers(spark):
    assert _one(spark, P.parse_integer, "+42") == 42
    assert _one(spark, P.parse_integer, "4.0") is None
    assert _one(spark, P.parse_decimal, "8000") == __import__("decimal").Decimal("8000.00")
    assert _one(spark, P.parse_decimal, "8000.") is None
    assert _one(spark, P.parse_boolean, " True ") is True
    assert _one(spark, P.parse_boolean, "sim") is None
    assert _one(spark, P.parse_boolean, "0") is False


def test_local_date_and_instants(spark):
    assert _one(spark, P.local_date, "2024-03-01T23:30:00-03:00") == dt.date(2024, 3, 1)
    assert _one(spark, lambda c: P.utc_date(P.parse_instant(c)), "2024-03-01T23:30:00-03:00") == dt.date(2024, 3, 2)
    assert _one(spark, P.parse_instant, "2024-03-01T23:30:00") is None
    assert _one(spark, P.local_hour, "15/01/2024 10:00") is None
    assert _one(spark, P.local_hour, "2024-01-15T07:05:00Z") == 7


def test_text_cleaning(spark):
    assert _one(spark, titlecase, "d'arc  o-neil ANA") == "D'arc  O-neil Ana"
    assert _one(spark, lambda c: strip_chars(c, ".-"), "123.456.789-01") == "12345678901"
    assert _one(spark, clean_phone, "+55 (11) 91234-5678") == "5511912345678"


def test_gender_mapping_is_exact(spark):
    assert _one(spark, gender_code, "Masculino") == "M"
    assert _one(spark, gender_code, "FEMININO") == "N/A"
    assert _one(spark, gender_code, " M") == "N/A"
    assert _one(spark, gender_code, None) == "N/A"


def test_date_parts_and_keys(spark):
    d = dt.date(2024, 1, 6)
    row = spark.createDataFrame([(d,)], "d date").select(
        *[v.alias(k) for k, v in date_parts("d").items()],
        *[v.alias(k) for k, v in date_flags("d").items()],
        date_key("d").alias("k"),
        date_key(F.lit(dt.date(2025, 1, 1)), end="2024-12-31").alias("outside"),
    ).first()
    assert (row.year, row.month, row.day, row.quarter, row.month_name, row.day_name) == ("2024", "01", "6", "1", "Jan", "Sat")
    assert row.semester == 1 and row.is_weekend is True and row.k == 6 and row.outside is None
