"""Shared column expressions on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import best_by, digits_to_int, pct_change, threshold_label, utc_date, yyyy_mm_dd


def test_threshold_label_bounds_and_null(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (39.99,), (40.0,), (None,)], "v double")
    cuts = [(15.0, "low"), (25.0, "moderate"), (40.0, "elevated")]
    got = [r.l for r in df.select(threshold_label("v", cuts, "extreme").alias("l")).collect()]
    assert got == ["low", "moderate", "elevated", "extreme", None]


def test_best_by_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0)], "n string, v double")
    row = df.agg(best_by("n", "v").alias("hi"), best_by("n", "v", highest=False).alias("lo")).collect()[0]
    assert (row.hi, row.lo) == ("a", "d")
    empty = df.filter("v IS NULL").agg(best_by("n", "v").alias("hi")).collect()[0]
    assert empty.hi is None


def test_parsing_helpers(spark):
    df = spark.createDataFrame([("2024-02-29", "007", 110.0, 100.0), ("2023-02-29", "7a", 1.0, 0.0)],
                               "d string, i string, a double, b double")
    rows = df.select(yyyy_mm_dd("d").alias("d"), digits_to_int("i").alias("i"), pct_change("a", "b").alias("p")).collect()
    assert rows[0].d == dt.date(2024, 2, 29) and rows[0].i == 7 and abs(rows[0].p - 10.0) < 1e-9
    assert rows[1].d is None and rows[1].i is None and rows[1].p is None


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        ts = dt.datetime(2024, 1, 1, 1, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date(F.col("t")).alias("d")).collect()[0].d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
