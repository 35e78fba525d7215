"""Hand-computed cases for the market operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.market import features, rotation, series, trends, volatility

D = dt.date


def bars(spark, rows):
    """Raw bar rows: (source_file, Date, Open, High, Low, Close, PE)."""
    return spark.createDataFrame(
        [(s, d, o, h, lo, c, None, None, pe, 3.0, 1.0) for s, d, o, h, lo, c, pe in rows],
        "source_file string, Date string, Open double, High double, Low double, Close double, "
        "Volume double, Turnover double, PE double, PB double, DivYield double",
    )


def registry(spark):
    return spark.createDataFrame(
        [("A.csv", "QX 50", "broad", "ohlc"), ("B.csv", "QX B", "sector", "ohlc_volume"),
         ("C.csv", "QX C", "sector", "ohlc_volume")],
        "source_file string, index_name string, index_category string, bar_layout string",
    )


def test_unify_parses_strictly_and_keeps_highest_close(spark):
    raw = bars(spark, [
        ("A.csv", "2024-01-02", 1.0, 2.0, 0.5, 100.0, 20.0),
        ("A.csv", "2024-01-02", 1.0, 2.0, 0.5, 101.0, 21.0),   # revised close wins
        ("A.csv", "2024-01-03", 5.0, 6.0, 4.0, 50.0, 20.0),
        ("A.csv", "2024-01-03", None, 6.0, 4.0, 50.0, 20.0),  # equal close: NULL open is lowest, wins
        ("A.csv", "2024-02-30", 1.0, 2.0, 0.5, 100.0, 20.0),  # impossible date
        ("A.csv", "2024-1-4", 1.0, 2.0, 0.5, 100.0, 20.0),    # other layout
        ("A.csv", "-", 1.0, 2.0, 0.5, 100.0, 20.0),
        ("A.csv", "2024-01-05", 1.0, 2.0, 0.5, 0.0, 20.0),    # zero close dropped
        ("A.csv", "2024-01-08", 0.0, 0.0, 0.0, 10.0, 20.0),   # zeros are not flagged
    ])
    out = {r.trade_date: r for r in series.unify_bars(raw, registry(spark)).collect()}
    assert sorted(out) == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 8)]
    assert out[D(2024, 1, 2)].close == 101.0 and out[D(2024, 1, 2)].pe == 21.0
    assert out[D(2024, 1, 3)].open is None and out[D(2024, 1, 3)].is_zero_ohlc is True
    assert out[D(2024, 1, 8)].is_zero_ohlc is False
    assert out[D(2024, 1, 2)].volume is None  # ohlc layout


def daily(spark, rows):
    """(index_name, category, date, close)."""
    df = spark.createDataFrame(rows, "index_name string, index_category string, trade_date date, close double")
    df = df.select(
        "trade_date", "index_name", "index_category", F.col("close").alias("open"),
        (F.col("close") + 1).alias("high"), (F.col("close") - 1).alias("low"), "close",
        F.lit(None).cast("double").alias("volume"), F.lit(None).cast("double").alias("turnover"),
        F.lit(20.0).alias("pe"), F.lit(3.0).alias("pb"), F.lit(1.0).alias("div_yield"),
        F.lit(False).alias("is_zero_ohlc"), F.current_timestamp().alias("ingestion_ts"),
    )
    return series.trend_daily(df)


def test_returns_never_cross_series(spark):
    out = daily(spark, [("QX 50", "broad", D(2024, 1, 2), 100.0), ("QX 50", "broad", D(2024, 1, 3), 105.0),
                        ("QX 50", "broad", D(2024, 1, 4), 110.25), ("QX B", "sector", D(2024, 1, 2), 500.0),
                        ("QX B", "sector", D(2024, 1, 3), 490.0)])
    got = {(r.index_name, r.trade_date): r.daily_return_pct for r in out.collect()}
    assert got[("QX 50", D(2024, 1, 2))] is None and got[("QX B", D(2024, 1, 2))] is None
    assert got[("QX 50", D(2024, 1, 3))] == pytest.approx(5.0)
    assert got[("QX 50", D(2024, 1, 4))] == pytest.approx(5.0)
    assert got[("QX B", D(2024, 1, 3))] == pytest.approx(-2.0)


def test_calendar_parts(spark):
    out = {r.trade_date: r for r in daily(spark, [("QX 50", "broad", D(2023, 3, 31), 1.0),
                                                 ("QX 50", "broad", D(2023, 1, 31), 1.0),
                                                 ("QX 50", "broad", D(2023, 1, 2), 1.0)]).collect()}
    assert out[D(2023, 3, 31)].is_month_end and out[D(2023, 3, 31)].is_quarter_end
    assert out[D(2023, 1, 31)].is_month_end and not out[D(2023, 1, 31)].is_quarter_end
    assert out[D(2023, 1, 2)].day_of_week == 2 and out[D(2023, 1, 2)].trade_week == 1


def test_monthly_return_mom_gap_and_rolling(spark):
    rows = [("QX 50", "broad", D(2024, 1, 2), 100.0), ("QX 50", "broad", D(2024, 1, 31), 110.0),
            ("QX 50", "broad", D(2024, 2, 1), 110.0), ("QX 50", "broad", D(2024, 2, 29), 121.0),
            ("QX 50", "broad", D(2024, 4, 1), 100.0), ("QX 50", "broad", D(2024, 4, 30), 90.0)]
    m = {r.trade_month: r for r in trends.monthly_trends(daily(spark, rows)).collect()}
    assert m[1].monthly_return_pct == pytest.approx(10.0)
    assert m[2].return_mom_pct == pytest.approx(0.0)
    assert m[4].return_mom_pct is None  # March missing: calendar aligned
    assert m[4].rolling_return_3m == pytest.approx(10 + 10 - 10)  # rows span the gap


def test_yearly_sum_and_yoy(spark):
    rows = [("QX 50", "broad", D(2023, 1, 2), 100.0), ("QX 50", "broad", D(2023, 1, 31), 110.0),
            ("QX 50", "broad", D(2024, 1, 2), 100.0), ("QX 50", "broad", D(2024, 1, 31), 120.0),
            ("QX 50", "broad", D(2024, 2, 1), 100.0), ("QX 50", "broad", D(2024, 2, 28), 105.0)]
    y = {r.trade_year: r for r in trends.yearly_trends(trends.monthly_trends(daily(spark, rows))).collect()}
    assert y[2024].annual_return_pct == pytest.approx(25.0)
    assert y[2024].return_yoy_pct == pytest.approx(15.0)
    assert y[2023].return_yoy_pct is None and y[2024].total_months == 2


def test_summaries_have_one_row_on_empty_input(spark):
    empty = daily(spark, [("QX 50", "broad", D(2024, 1, 2), 100.0)]).limit(0)
    assert trends.trends_summary(empty, trends.ytd_returns_of(empty)).count() == 1
    vix = spark.createDataFrame([], "trade_date date, close double")
    vol = volatility.volatility_daily(empty, vix)
    assert volatility.volatility_summary(vol).count() == 1
    assert rotation.sector_summary(rotation.sector_performance(rotation.sector_monthly(empty))).count() == 1


def test_volatility_measures_and_regimes(spark):
    rows = [("QX 50", "broad", D(2024, 1, 1) + dt.timedelta(days=i), 100.0 * (1.01 ** i)) for i in range(30)]
    d = daily(spark, rows)
    vix = spark.createDataFrame(
        [(D(2024, 1, 2), 14.9), (D(2024, 1, 3), 15.0), (D(2024, 1, 4), 25.0), (D(2024, 1, 5), 40.0),
         (D(2024, 1, 5), 40.1)],
        "trade_date date, close double",
    )
    out = volatility.volatility_daily(d, vix).orderBy("trade_date", "vix_close").collect()
    assert out[1].high_low_spread_pct == pytest.approx(2.0 / 100.0 * 100)
    assert out[29].rolling_vol_21d == pytest.approx(0.0, abs=1e-9)  # equal returns
    assert all(r.drawdown_pct == pytest.approx(0.0) for r in out)  # rising closes
    regimes = [(r.vix_close, r.vix_regime) for r in out if r.vix_close is not None]
    assert regimes == [(14.9, "low"), (15.0, "moderate"), (25.0, "elevated"), (40.0, "extreme"), (40.1, "extreme")]
    assert len(out) == 31  # two volatility rows on one date give two rows
    assert out[0].true_range is None


def test_sector_rank_ties_signal_and_labels(spark):
    rows = []
    for name, closes in {"QX 50": (100, 110), "QX B": (100, 120), "QX C": (100, 120)}.items():
        rows += [(name, "broad" if name == "QX 50" else "sector", D(2024, 1, 2), float(closes[0])),
                 (name, "broad" if name == "QX 50" else "sector", D(2024, 1, 30), float(closes[1]))]
    monthly = rotation.sector_monthly(daily(spark, rows))
    got = {r.index_name: r for r in monthly.collect()}
    assert got["QX B"].sector_rank_in_month == 1 and got["QX C"].sector_rank_in_month == 1
    assert got["QX 50"].sector_rank_in_month == 2
    assert got["QX B"].relative_strength == pytest.approx(10.0)
    labels = {r.position_label: r.index_name for r in
              rotation.leaders_laggards(rotation.sector_performance(monthly)).collect()}
    assert labels == {"leader_1": "QX B", "leader_2": "QX C", "laggard_1": "QX B", "laggard_2": "QX C"}


def test_momentum_quadrants(spark):
    df = spark.createDataFrame([(5.0, 1.5), (-1.0, 0.3), (3.0, -0.8), (-2.0, -1.2), (None, 1.0)],
                               "r double, s double")
    got = [r.m for r in df.select(rotation.momentum_signal("s", "r").alias("m")).collect()]
    assert got == ["leading", "deteriorating", "recovering", "lagging", None]


def test_lags_and_rolling_mean(spark):
    rows = [("QX 50", "broad", D(2024, 1, 1) + dt.timedelta(days=i), c)
            for i, c in enumerate([100.0, 102.0, 104.0, 106.0, 110.0])]
    out = features.rolling_means(features.lag_features(daily(spark, rows))).orderBy("trade_date").collect()
    assert out[-1].rolling_mean_5d == pytest.approx(104.4)
    assert [r.lag_return_1d for r in out][:2] == [None, None]
    assert out[2].lag_return_1d == pytest.approx(2.0)


def test_drawdown_episodes_by_hand(spark):
    from strata.plans.market.risk import drawdown_episodes
    closes = [100.0, 90.0, 95.0, 101.0, 80.0, 85.0, 101.0, 100.0]
    rows = [("QX 50", "broad", D(2024, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    got = drawdown_episodes(daily(spark, rows), min_depth_pct=5.0).orderBy("episode_no").collect()
    assert [(r.peak_close, r.trough_close, r.trading_days_below) for r in got] == [(100.0, 90.0, 2), (101.0, 80.0, 2)]
    assert got[0].max_drawdown_pct == pytest.approx(-10.0)
    assert got[0].recovery_date == D(2024, 1, 4) and got[1].recovery_date == D(2024, 1, 7)
    assert got[1].trough_date == D(2024, 1, 5) and got[1].start_date == D(2024, 1, 5)


def test_drawdown_never_positive_on_real_bars(spark, sf001):
    vol = volatility.volatility_daily(series.trends_from(spark, sf001), series.vix_from(spark, sf001))
    assert vol.filter(F.col("drawdown_pct") > 0).count() == 0
    assert vol.filter(F.col("true_range") < 0).count() == 0


def test_missing_benchmark_month_gives_null_strength(spark):
    rows = [("QX 50", "broad", D(2024, 1, 2), 100.0), ("QX 50", "broad", D(2024, 1, 30), 110.0),
            ("QX B", "sector", D(2024, 1, 2), 100.0), ("QX B", "sector", D(2024, 1, 30), 120.0),
            ("QX B", "sector", D(2024, 2, 1), 100.0), ("QX B", "sector", D(2024, 2, 28), 90.0)]
    perf = rotation.sector_performance(rotation.sector_monthly(daily(spark, rows)))
    got = {(r.index_name, r.trade_month): r for r in perf.collect()}
    feb = got[("QX B", 2)]
    assert feb.benchmark_monthly_return is None and feb.relative_strength is None
    assert feb.rolling_rs_3m == pytest.approx(10.0)  # NULL strengths are skipped in the mean
    assert feb.momentum_signal == "deteriorating"  # strength positive, return negative
    assert got[("QX B", 1)].momentum_signal == "leading"


def test_exact_percentiles_follow_the_position_rule(spark, sf001):
    import math

    daily = series.trends_from(spark, sf001)
    exact = {(r.index_name, r.trade_year): r for r in features.return_distribution(daily, exact=True).collect()}
    values = {}
    for r in daily.filter(F.col("daily_return_pct").isNotNull()).select("index_name", "trade_year", "daily_return_pct").collect():
        values.setdefault((r.index_name, r.trade_year), []).append(r.daily_return_pct)
    for key, xs in values.items():
        xs.sort()
        for p, col in ((0.05, "percentile_5th"), (0.25, "percentile_25th"), (0.75, "percentile_75th"),
                       (0.95, "percentile_95th")):
            assert exact[key][col] == xs[max(math.ceil(p * len(xs)), 1) - 1]
    approx = {(r.index_name, r.trade_year): r for r in features.return_distribution(daily).collect()}
    for key, xs in values.items():
        target = math.ceil(0.25 * len(xs))
        assert abs(xs.index(approx[key].percentile_25th) + 1 - target) <= 1 + len(xs) / 10000
    monthly = volatility.volatility_monthly(volatility.volatility_daily(daily, series.vix_from(spark, sf001)), exact=True)
    assert monthly.filter(F.col("monthly_vol_stdev").isNotNull() & F.col("instability_flag").isNull()).count() == 0
