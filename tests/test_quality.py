"""Warn, drop and fail rules on small rows."""

import pytest
from pyspark.sql import functions as F

from strata.operators import expect_drop, expect_fail, expect_warn, violation_counts, warnings

RULES = {"positive": "x > 0", "small": "x < 10"}


def test_drop_treats_null_as_violation(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,), (20,)], "x int")
    assert [r.x for r in expect_drop(df, RULES).collect()] == [1]


def test_warn_counts_and_keeps_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,), (20,)], "x int")
    out = expect_warn(df, RULES, "numbers_test")
    assert out.count() == 4
    assert warnings("numbers_test") == {"rows_checked": 4, "positive": 2, "small": 2}
    report = {r.rule_name: (r.rows_checked, r.rows_failed) for r in violation_counts(df, RULES, "t").collect()}
    assert report == {"positive": (4, 2), "small": (4, 2)}


def test_fail_names_the_rule(spark):
    df = spark.createDataFrame([(1,), (-1,)], "x int")
    assert expect_fail(df.filter(F.col("x") > 0), RULES, "ok").count() == 1
    with pytest.raises(Exception, match="positive"):
        expect_fail(df, RULES, "numbers").collect()
