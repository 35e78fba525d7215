"""Next-day return forecast trained on the daily feature matrix.

The label is each index's next trading day return. Rows before a date cut
(the ``train_share`` quantile of trading dates) train a distributed linear
model; later rows are held out and scored per index against a naive baseline
that predicts the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.market.features import cyclical_encoding, lag_features, rolling_means
from strata.plans.market.series import trends_from, vix_from
from strata.plans.market.volatility import high_low_spread, rolling_volatility
from strata.session import materialize

FEATURES = [
    "daily_return_pct", "lag_return_1d", "lag_return_5d", "lag_return_21d",
    "close_vs_mean_5d", "close_vs_mean_21d", "rolling_vol_21d", "rolling_vol_63d",
    "high_low_spread_pct", "month_sin", "month_cos", "dow_sin", "dow_cos",
]


def model_rows(daily: DataFrame, vix: DataFrame) -> DataFrame:
    """One row per index and date with features and the next-day return label.

    The volatility index is averaged per date first so that repeated dates do
    not duplicate rows; price levels enter as ratios to their rolling means. A date
    without an index level keeps it NULL and has ``vix_known`` 0.
    """
    w = Window.partitionBy("index_name").orderBy("trade_date")
    vix_by_date = vix.groupBy("trade_date").agg(F.avg("close").alias("vix_level"))
    rows = cyclical_encoding(rolling_volatility(high_low_spread(rolling_means(lag_features(daily)))))
    rows = (
        rows.withColumn("label", F.lead("daily_return_pct", 1).over(w))
        .withColumn("close_vs_mean_5d", F.col("close") / F.col("rolling_mean_5d") - 1)
        .withColumn("close_vs_mean_21d", F.col("close") / F.col("rolling_mean_21d") - 1)
        .join(vix_by_date, "trade_date", "left")
        .withColumn("vix_known", F.when(F.col("vix_level").isNotNull(), 1.0).otherwise(0.0))
    )
    return rows.filter(F.col("label").isNotNull()).na.fill(0.0, subset=FEATURES)


def fit_and_score(rows: DataFrame, train_share: float = 0.8, reg_param: float = 0.01) -> DataFrame:
    """Fit on dates before the cut, score later dates per index.

    A missing volatility index stands at its mean over the training rows.
    """
    cut = rows.agg(F.percentile_approx("trade_date_num", train_share, 10000).alias("_cut"))
    rows = rows.crossJoin(F.broadcast(cut)).withColumn("is_train", F.col("trade_date_num") < F.col("_cut"))
    train = rows.filter("is_train")
    test = rows.filter("NOT is_train")
    pipeline = Pipeline(stages=[
        Imputer(inputCol="vix_level", outputCol="vix_filled"),
        VectorAssembler(inputCols=[*FEATURES, "vix_known", "vix_filled"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    train_mean = train.agg(F.avg("label").alias("_train_mean"))
    train_counts = train.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_train"))
    scored = model.transform(test).crossJoin(F.broadcast(train_mean))
    err = F.col("prediction") - F.col("label")
    base_err = F.col("_train_mean") - F.col("label")
    per_index = scored.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.min("trade_date").alias("test_start_date"),
        F.max("trade_date").alias("test_end_date"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
        F.avg(F.when(F.signum("prediction") == F.signum("label"), 1.0).otherwise(0.0)).alias("direction_hit_rate"),
    )
    return per_index.join(train_counts, "index_name", "left").select(
        "index_name", "n_train", "n_test", "test_start_date", "test_end_date",
        "rmse", "mae", "baseline_rmse", "direction_hit_rate",
    )


def next_day_return_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of a next-day return model, per index.

    Fitting reads the rows several times (cut date, scaler, solver, baseline),
    so the feature rows are stored once instead of re-running their windows.
    """
    rows = model_rows(trends_from(spark, base_dir), vix_from(spark, base_dir))
    rows = materialize(rows.withColumn("trade_date_num", F.unix_date("trade_date")))
    return fit_and_score(rows)
