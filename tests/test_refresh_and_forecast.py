"""Whole refreshes at sf0.001 and the forecast's held-out accuracy."""

import math

import pytest

from strata.operators.quality import warnings
from strata.plans.market.forecast import model_rows, next_day_return_forecast
from strata.plans.market.series import trends_from, unified_from, vix_from
from strata.plans.pipelines import Publisher, commerce_refresh, market_refresh


def test_market_refresh_writes_every_layer(spark, sf0001, tmp_path):
    out = {r.table_name: (r.layer, r.row_count) for r in market_refresh(spark, sf0001, str(tmp_path)).collect()}
    assert {layer for layer, _ in out.values()} == {"bronze", "silver", "gold"}
    assert out["market_silver.index_daily_unified"][1] == unified_from(spark, sf0001).count()
    assert out["market_gold.trends_exec_summary"][1] == 1
    assert spark.table("market_silver.index_daily_unified").count() == out["market_silver.index_daily_unified"][1]


def test_forecast_scores_held_out_dates(spark, sf001):
    rows = next_day_return_forecast(spark, sf001).collect()
    assert rows and all(r.n_test > 0 and r.n_train > 0 for r in rows)
    for r in rows:
        assert math.isfinite(r.rmse) and r.test_start_date <= r.test_end_date
        # A regularised linear model should not be far worse than predicting the mean.
        assert r.rmse <= 1.5 * r.baseline_rmse


def test_refresh_counts_warnings_and_replaces_tables(spark, sf0001, tmp_path):
    first, second = ({r.table_name: r.row_count for r in market_refresh(spark, sf0001, str(tmp_path)).collect()} for _ in "ab")
    assert first == second
    assert warnings("index_volatility_daily")["rows_checked"] == first["market_gold.index_volatility_daily"]


def test_missing_volatility_index_is_not_read_as_zero(spark, sf001):
    daily = trends_from(spark, sf001)
    rows = model_rows(daily, vix_from(spark, sf001).limit(0))
    assert rows.where("vix_level IS NOT NULL OR vix_known <> 0").isEmpty()


def test_the_rule_report_opens_only_tables_with_rules(spark):
    publisher = Publisher(spark, "lean", None)
    spark.range(1).selectExpr("10.0 close").write.mode("overwrite").saveAsTable("lean_silver.vix_daily_clean")
    publisher.written = [("bronze", "lean_bronze.raw_never_opened"), ("silver", "lean_silver.vix_daily_clean")]
    assert [tuple(r) for r in publisher.rule_report().collect()] == [("vix_daily_clean", "vix_range", "warn", 1, 0)]
