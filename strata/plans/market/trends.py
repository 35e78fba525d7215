"""Trend marts: monthly and yearly trends, year-to-date returns and a snapshot.

Monthly bars come from one aggregate per (index, month) with ``min_by`` and
``max_by`` for the first and last close, so no ranking or self-join is needed.
Month-over-month and year-over-year changes use a range frame on a month
number: calendar aligned, so a missing month yields NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import best_by, pct_change
from strata.operators import expect_warn, month_number, trailing, value_periods_back, with_anchor
from strata.plans.market.series import BENCHMARK, trends_from

SERIES = ["index_name", "index_category"]

MONTHLY_COLUMNS = [
    "index_name", "index_category", "trade_year", "trade_month", "trade_month_date",
    "total_trading_days", "avg_daily_return_pct", "avg_pe", "avg_pb", "avg_div_yield",
    "month_open", "month_close", "monthly_return_pct", "return_mom_pct", "return_yoy_pct",
    "rolling_return_3m", "rolling_return_6m",
]
MONTHLY_RULES = {"monthly_return_range": "monthly_return_pct IS NULL OR monthly_return_pct BETWEEN -60 AND 60"}


def monthly_trends(daily: DataFrame, rolling=(3, 6)) -> DataFrame:
    """Per index and month: first/last close, return, means, MoM/YoY and rolling sums.

    MoM and YoY are differences in percentage points against the same index
    exactly 1 and 12 calendar months earlier. Rolling sums count month rows.
    """
    monthly = (
        daily.withColumn("trade_month_date", F.trunc("trade_date", "month"))
        .groupBy(*SERIES, "trade_year", "trade_month", "trade_month_date")
        .agg(
            F.count(F.lit(1)).alias("total_trading_days"),
            F.avg("daily_return_pct").alias("avg_daily_return_pct"),
            F.avg("pe").alias("avg_pe"),
            F.avg("pb").alias("avg_pb"),
            F.avg("div_yield").alias("avg_div_yield"),
            F.min_by("close", "trade_date").alias("month_open"),
            F.max_by("close", "trade_date").alias("month_close"),
        )
        .withColumn("monthly_return_pct", pct_change("month_close", "month_open"))
        .withColumn("_month_no", month_number("trade_month_date"))
    )
    ret = F.col("monthly_return_pct")
    out = monthly.withColumn(
        "return_mom_pct", ret - value_periods_back("monthly_return_pct", SERIES, "_month_no", 1)
    ).withColumn(
        "return_yoy_pct", ret - value_periods_back("monthly_return_pct", SERIES, "_month_no", 12)
    )
    for n in rolling:
        out = out.withColumn(
            f"rolling_return_{n}m", trailing(F.sum, "monthly_return_pct", SERIES, "_month_no", n)
        )
    return out.select(*MONTHLY_COLUMNS)


YEARLY_COLUMNS = [
    "index_name", "index_category", "trade_year", "total_months", "total_trading_days",
    "annual_return_pct", "max_monthly_return", "min_monthly_return", "avg_monthly_return",
    "avg_pe", "avg_pb", "year_start_date", "return_yoy_pct",
]


def yearly_trends(monthly: DataFrame) -> DataFrame:
    """Per index and year from its month rows; the annual return is a sum of months."""
    yearly = monthly.groupBy(*SERIES, "trade_year").agg(
        F.count(F.lit(1)).alias("total_months"),
        F.sum("total_trading_days").alias("total_trading_days"),
        F.sum("monthly_return_pct").alias("annual_return_pct"),
        F.max("monthly_return_pct").alias("max_monthly_return"),
        F.min("monthly_return_pct").alias("min_monthly_return"),
        F.avg("monthly_return_pct").alias("avg_monthly_return"),
        F.avg("avg_pe").alias("avg_pe"),
        F.avg("avg_pb").alias("avg_pb"),
        F.min("trade_month_date").alias("year_start_date"),
    )
    return yearly.withColumn(
        "return_yoy_pct",
        F.col("annual_return_pct") - value_periods_back("annual_return_pct", SERIES, "trade_year", 1),
    ).select(*YEARLY_COLUMNS)


YTD_COLUMNS = ["index_name", "ytd_open", "ytd_close", "ytd_return_pct", "latest_pe", "latest_pb"]


def ytd_returns_of(daily: DataFrame) -> DataFrame:
    """Price return within the calendar year of the latest trade date, per index.

    One pass over the daily rows: first and last close and the last valuation
    per (index, year), then the rows of the latest year are kept from that
    small table.
    """
    per_year = daily.groupBy("index_name", F.year("trade_date").alias("_year")).agg(
        F.min_by("close", "trade_date").alias("ytd_open"),
        F.max_by("close", "trade_date").alias("ytd_close"),
        F.max_by("pe", "trade_date").alias("latest_pe"),
        F.max_by("pb", "trade_date").alias("latest_pb"),
    )
    latest_year = per_year.agg(F.max("_year").alias("_anchor_year"))
    return (
        with_anchor(per_year, latest_year)
        .filter(F.col("_year") == F.col("_anchor_year"))
        .withColumn("ytd_return_pct", pct_change("ytd_close", "ytd_open"))
        .select(*YTD_COLUMNS)
    )


def trends_summary(daily: DataFrame, ytd: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Exactly one row: data date, index count, best/worst YTD and benchmark valuation."""
    coverage = daily.agg(
        F.max("trade_date").alias("data_through_date"),
        F.count_distinct("index_name").alias("total_indices"),
    )
    is_bench = F.col("index_name") == F.lit(benchmark)
    picks = ytd.agg(
        best_by("index_name", "ytd_return_pct").alias("best_ytd_index"),
        F.max("ytd_return_pct").alias("best_ytd_return_pct"),
        best_by("index_name", "ytd_return_pct", highest=False).alias("worst_ytd_index"),
        F.min("ytd_return_pct").alias("worst_ytd_return_pct"),
        F.max(F.when(is_bench, F.col("latest_pe"))).alias("benchmark_latest_pe"),
        F.max(F.when(is_bench, F.col("latest_pb"))).alias("benchmark_latest_pb"),
    )
    return coverage.crossJoin(picks).withColumn("kpi_generated_ts", F.current_timestamp())


# Jobs.

def index_monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly trend per index; counts monthly returns outside ±60."""
    return expect_warn(monthly_trends(trends_from(spark, base_dir)), MONTHLY_RULES, "index_monthly_trends")


def index_yearly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly trend per index from its month rows."""
    return yearly_trends(monthly_trends(trends_from(spark, base_dir)))


def ytd_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date price return per index in the latest trade year."""
    return ytd_returns_of(trends_from(spark, base_dir))


def trends_exec_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row trend snapshot: data date, index count, best and worst YTD, benchmark valuation."""
    daily = trends_from(spark, base_dir)
    return trends_summary(daily, ytd_returns_of(daily))
