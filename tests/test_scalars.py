"""Column functions on odd inputs built here."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from meridian.functions import scalars as S


def test_event_time_formats(spark):
    rows = [("2024-03-01T10:01:00Z",), ("2024-03-01 10:01:00",), ("2024-03-01T10:01:00.123Z",),
            ("03/01/2024 10:01",), (None,), ("2024-02-30 10:00:00",), (" 2024-03-01 10:01:00",)]
    out = [r[0] for r in spark.createDataFrame(rows, "s string").select(S.parse_event_time(F.col("s"))).collect()]
    assert out == [datetime(2024, 3, 1, 10, 1), datetime(2024, 3, 1, 10, 1), datetime(2024, 3, 1, 10, 1, 0, 123000),
                   None, None, None, None]


def test_line_total_reads_trimmed_exact_decimals(spark):
    rows = [(" 2 ", "9.50"), ("3", ""), (None, "1.00"), ("x", "1.00"), ("1", "0.10")]
    out = [r[0] for r in spark.createDataFrame(rows, "q string, p string")
           .select(S.line_total("q", "p")).collect()]
    assert out == [Decimal("19.0000"), None, None, None, Decimal("0.1000")]


def test_hash_key_is_non_negative_even_for_the_smallest_integer(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("a"))
    assert df.select(S.hash_key("a", F.lit("x")).alias("h")).filter("h < 0").count() == 0


def test_date_keys(spark):
    rows = [("2024-12-01",), ("20241201",), ("2024-13-01",), (None,), ("2024/12/01",), ("",)]
    df = spark.createDataFrame(rows, "d string")
    once = [r[0] for r in df.select(S.normalize_date_key(F.col("d"))).collect()]
    assert once == ["20241201", "20241201", "2024-13-01", None, "2024/12/01", ""]
    twice = df.select(S.normalize_date_key(S.normalize_date_key(F.col("d")))).collect()
    assert [r[0] for r in twice] == once
    read = [r[0] for r in df.select(S.read_date_key(F.col("d"))).collect()]
    assert [str(x) if x else None for x in read] == ["2024-12-01", "2024-12-01", None, None, None, None]


def test_range_midpoint_and_recoding(spark):
    rows = [("50,000-75,000",), ("150,000+",), (None,), ("0-25,000",), ("a-b",)]
    out = [r[0] for r in spark.createDataFrame(rows, "r string").select(S.range_midpoint(F.col("r"))).collect()]
    assert out == [62500.0, None, None, 12500.0, None]
    g = spark.createDataFrame([("M",), ("F",), ("m",), ("X",), (None,)], "g string")
    assert [r[0] for r in g.select(S.recode("g", {"M": "Male", "F": "Female"}, "Other")).collect()] == \
        ["Male", "Female", "Other", "Other", "Other"]
    tiers = spark.createDataFrame([("Gold",), ("Diamond",), (None,)], "t string")
    assert [r[0] for r in tiers.select(S.ordinal_encode("t", ["Basic", "Silver", "Gold", "Platinum"])).collect()] == \
        [2.0, None, None]
