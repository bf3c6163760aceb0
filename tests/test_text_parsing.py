"""Strict text parsers on made-up CSV field values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from curbside.functions.text import parse_datetime, parse_decimal, parse_int


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_integer_rule(spark):
    values = ["161", " 48 ", "012", "+5", "-3", "0", "161.0", " ", "", "N/A", None, "1 2",
              "99999999999"]
    assert _one(spark, parse_int, values) == [161, 48, 12, 5, -3, 0, None, None, None, None,
                                               None, None, None]


def test_decimal_rule(spark):
    values = [".00", "3", "3.5", "12.75", "-7", "+1.", "1,2", "", None, "abc", " 2.5 "]
    assert _one(spark, parse_decimal, values) == [0.0, 3.0, 3.5, 12.75, -7.0, 1.0, None, None,
                                                   None, None, 2.5]


def test_csv_datetime_rule(spark):
    values = ["2019-01-01 00:30:00", "2019-02-30 10:00:00", "2019-13-45 99:00:00",
              "2019-01-01T00:30:00", "2019-01-01 00:30:00.000", "2019-01-01 00:30", "", None]
    assert _one(spark, parse_datetime, values) == [dt.datetime(2019, 1, 1, 0, 30), None, None,
                                                    None, None, None, None, None]
