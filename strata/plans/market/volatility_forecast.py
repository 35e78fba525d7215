"""How much each index will move over its next trading month.

Volatility comes in spells: the best single guess is that of the last month. A linear
model learns how far to move away from it when the last week or quarter was calmer or
wilder. It works with ratios, so one model serves all indices, whatever their level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import trailing
from strata.plans.market.series import trends_from
from strata.session import materialize

AHEAD = 21  # trading days
SCORED_MONTHS = 12
LEAST = 0.01  # percent a day: what a series that doesn't move counts as in a ratio
FEATURES = ["week_to_month", "quarter_to_month"]


def log_ratio(value: str, base: str) -> Column:
    """Logarithm of ``value / base``; 0, no difference, where either is missing."""
    of = lambda name: F.log(F.greatest(F.col(name), F.lit(LEAST)))
    return F.when(F.col(value).isNotNull() & F.col(base).isNotNull(), of(value) - of(base)).otherwise(0.0)


def volatility_cases(daily: DataFrame) -> DataFrame:
    """Each index and date with what is known of its volatility, and that of its next ``AHEAD`` rows.

    ``known_on`` is the date on which the latter was known; both are NULL while rows are
    missing. An index without a month of its own starts from the mean of all others on that date.
    """
    following = Window.partitionBy("index_name").orderBy("trade_date").rowsBetween(1, AHEAD)
    whole = F.count(F.lit(1)).over(following) == AHEAD
    past = lambda n: trailing(F.stddev_samp, "daily_return_pct", "index_name", "trade_date", n)
    rows = daily.select(
        "index_name",
        "trade_date",
        past(5).alias("week"),
        past(21).alias("month"),
        past(63).alias("quarter"),
        F.when(whole, F.stddev_samp("daily_return_pct").over(following)).alias("realised_vol_21d"),
        F.when(whole, F.max("trade_date").over(following)).alias("known_on"),
    )
    others = F.avg("month").over(Window.partitionBy("trade_date"))
    return rows.select(
        "index_name",
        "trade_date",
        F.coalesce("month", others, F.lit(0.0)).alias("month"),
        log_ratio("week", "month").alias("week_to_month"),
        log_ratio("quarter", "month").alias("quarter_to_month"),
        "realised_vol_21d",
        "known_on",
    )


def split_cases(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from, whose outcome was known before the latest ``SCORED_MONTHS`` months, and the rows of these."""
    first = cases.agg(F.add_months(F.trunc(F.max("trade_date"), "month"), 1 - SCORED_MONTHS).alias("scored_from"))
    dated = cases.crossJoin(F.broadcast(first))
    train = dated.filter("known_on < scored_from AND realised_vol_21d IS NOT NULL")
    return train.drop("scored_from"), dated.filter("trade_date >= scored_from").drop("scored_from")


def forecast(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_vol_21d``; last month's volatility goes on where there is nothing to learn from."""
    change = F.lit(0.0)
    if not train.isEmpty():
        model = LinearRegression(featuresCol="features", labelCol="change", predictionCol="predicted_change", regParam=0.01)
        steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model])
        rows = steps.fit(train.withColumn("change", log_ratio("realised_vol_21d", "month"))).transform(rows)
        change = F.col("predicted_change")
    return rows.select("index_name", "trade_date", (F.col("month") * F.exp(change)).alias("predicted_vol_21d"), "realised_vol_21d")


def index_volatility_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and realised volatility per index and date of the latest twelve months."""
    return forecast(*split_cases(materialize(volatility_cases(trends_from(spark, base_dir)))))
