"""Indices against the benchmark: how closely they follow it, and what holding the leading sectors would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import month_number, value_periods_back
from strata.plans.market.rotation import sector_monthly_from, sector_performance
from strata.plans.market.series import BENCHMARK, trends_from

START_VALUE = 100.0


def benchmark_beta(daily: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Beta, correlation and tracking error of daily returns per index and year.

    Returns of one date meet in a window over that date, so the benchmark needs no
    join. Sides that never move have no beta or correlation.
    """
    own, base = F.col("daily_return_pct"), F.col("benchmark_return")
    on_date = F.max(F.when(F.col("index_name") == benchmark, own)).over(Window.partitionBy("trade_date"))
    paired = daily.select("index_name", "trade_date", F.year("trade_date").alias("trade_year"), "daily_return_pct", on_date.alias("benchmark_return"))
    moves = lambda side: F.min(side) < F.max(side)
    together = F.covar_pop(own, base)
    return (
        paired.filter(own.isNotNull() & base.isNotNull())
        .groupBy("index_name", "trade_year")
        .agg(
            F.count(F.lit(1)).alias("paired_days"),
            F.when(moves(base), together / F.var_pop(base)).alias("beta"),
            F.when(moves(base) & moves(own), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / (F.stddev_pop(own) * F.stddev_pop(base))))).alias("correlation"),
            F.when(F.count(F.lit(1)) > 1, F.stddev_samp(own - base)).alias("tracking_error_pct"),
        )
    )


def rotation_backtest(performance: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Growth of holding, in each month, the sectors that were leading the month before.

    Returns run from one month's close to the next month's; a missing month has
    none. The compounding window runs over one row for each calendar month.
    """
    before = lambda column: value_periods_back(column, ["index_name"], "month_no", 1)
    rows = performance.withColumn("month_no", month_number("trade_month_date")).select(
        "index_name", "index_category", "trade_month_date",
        ((F.col("month_close") / before("month_close") - 1) * 100).alias("month_return"),
        before("momentum_signal").alias("signal"),
    )
    held = F.when((F.col("index_category") == "sector") & (F.col("signal") == "leading"), F.col("month_return"))
    months = rows.groupBy("trade_month_date").agg(
        F.count(held).alias("held_indices"),
        F.coalesce(F.avg(held), F.lit(0.0)).alias("portfolio_return_pct"),
        F.max(F.when(F.col("index_name") == benchmark, F.col("month_return"))).alias("benchmark_return_pct"),
    )
    so_far = Window.orderBy("trade_month_date").rowsBetween(Window.unboundedPreceding, 0)
    worth = lambda column: F.product(1 + F.col(column) / 100).over(so_far) * START_VALUE
    return months.filter("benchmark_return_pct IS NOT NULL").select(
        "*", worth("portfolio_return_pct").alias("portfolio_value"), worth("benchmark_return_pct").alias("benchmark_value")
    )


def index_benchmark_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each index follows the benchmark in every year."""
    return benchmark_beta(trends_from(spark, base_dir))


def sector_rotation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly returns and growth of last month's leading sectors, next to the benchmark's."""
    return rotation_backtest(sector_performance(sector_monthly_from(spark, base_dir)))
