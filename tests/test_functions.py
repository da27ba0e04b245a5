"""Column helpers: UTC days, month starts, qualified names, safe ratios, windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsmeter.functions.exprs import qualified_name, ratio
from opsmeter.functions.time import closed_window, month_start, trailing_window, utc_date


def test_helpers_follow_sql_null_and_date_rules(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 31, 23, 59, 59, tzinfo=utc), dt.date(2026, 7, 31), "t", "c", 3, 0),
         (dt.datetime(2026, 8, 1, 0, 0, 0, tzinfo=utc), dt.date(2026, 8, 1), "t", None, 3, 2)],
        "ts timestamp, d date, a string, b string, n int, m int")
    rows = df.select(utc_date("ts").alias("day"), month_start("d").alias("month"),
                     qualified_name("a", "b").alias("q"),
                     ratio(F.col("n"), F.col("m")).alias("r"),
                     trailing_window("d", 7, "2026-08-07").alias("recent"),
                     closed_window("ts", "2026-07-01", "2026-08-01").alias("july")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2026, 7, 31), dt.date(2026, 7, 1), "t.c", None, True, True),
        (dt.date(2026, 8, 1), dt.date(2026, 8, 1), None, 1.5, True, False)]


def test_utc_day_does_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 8, 1, 3, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_date("ts")).collect()[0][0] == dt.date(2026, 8, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
