"""Column functions on hand-written texts, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.functions import casts, text

MONEY_CASES = [
    ("$21.4 million", 21_400_000.0, 21_400_000.0),
    ("US$1.5 Billion", 1_500_000_000.0, 1_500_000_000.0),
    ("$4 millon", 4_000_000.0, 4_000_000.0),
    ("$1,234,567", 1_234_567.0, 1_234_567.0),
    ("$10–12 million", 12_000_000.0, 12_000_000.0),
    ("$5 million-plus", 5_000_000.0, 5_000_000.0),
    ("$5 million (1990-91)", None, None),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$1,234 million", None, None),
    ("$500", None, None),
    ("£5 million", None, None),
    ("$[1] 5 million", None, 5_000_000.0),
    ("$ 21.4 million", 21_400_000.0, 21_400_000.0),
    ("$ 1,234", 1234.0, 1234.0),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("raw,box_office,budget", MONEY_CASES)
def test_money(spark, raw, box_office, budget):
    df = spark.createDataFrame([(raw,)], "t string")
    row = df.select(text.box_office_dollars(F.col("t")).alias("b"), text.budget_dollars(F.col("t")).alias("g")).first()
    assert row["b"] == pytest.approx(box_office) if box_office is not None else row["b"] is None
    assert row["g"] == pytest.approx(budget) if budget is not None else row["g"] is None


DATE_CASES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("TBA", None),
    ("February 30, 1990", None),
    ("September 23, 1983 (France) January 23, 1984 (Japan)", dt.date(1983, 9, 23)),
    ("Released 2001 in cinemas", dt.date(2001, 1, 1)),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", DATE_CASES)
def test_release_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(text.parse_release_date(F.col("t"))).first()[0] == expected


DURATION_CASES = [
    ("102 minutes", 102),
    ("1 hour 42 minutes", 102),
    ("1 hour, 42 minutes", 60),
    ("90–95 minutes", 95),
    ("102 Minutes", 0),
    ("1h 42m", 102),
    ("2 hours", 120),
    ("unknown", 0),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", DURATION_CASES)
def test_running_minutes(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(text.parse_running_minutes(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("/title/tt12345678/", "tt1234567"), ("/name/nm0000001/", None), ("x tt0000001 tt0000002", "tt0000001"), (None, None)],
)
def test_imdb_id(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(text.extract_imdb_id(F.col("t"))).first()[0] == expected


def test_flags_and_lenient_casts(spark):
    df = spark.createDataFrame([("True", "12.0"), ("true", "x"), (None, None)], "v string, n string")
    got = df.select(casts.to_flag(F.col("v")).alias("f"), casts.cast_lenient(F.col("n"), "double").alias("d")).collect()
    assert [(r.f, r.d) for r in got] == [(True, 12.0), (False, None), (False, None)]


def test_strict_cast_accepts_whole_decimals_and_rejects_text(spark):
    ok = spark.createDataFrame([("12",), ("12.0",), (None,)], "n string")
    assert [r[0] for r in ok.select(casts.cast_strict(F.col("n"), "bigint", "n")).collect()] == [12, 12, None]
    bad = spark.createDataFrame([("12.5",)], "n string")
    with pytest.raises(Exception, match="invalid bigint"):
        bad.select(casts.cast_strict(F.col("n"), "bigint", "n")).collect()
    missing = spark.createDataFrame([(None,)], "n string")
    with pytest.raises(Exception, match="missing value"):
        missing.select(casts.cast_strict(F.col("n"), "bigint", "n", allow_null=False)).collect()
