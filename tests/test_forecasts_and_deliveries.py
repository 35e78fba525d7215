"""Forecasts of demand and volatility, and the revenue mart fed by deliveries.

All categories, prices and orders below are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from strata.plans.commerce import deliveries, demand
from strata.plans.market import volatility, volatility_forecast

SOLD = "product_category_en string, month_no long, items long"
UTC = dt.timezone.utc


def _demand(spark, sold: dict) -> dict:
    rows = [(c, m, n) for (c, m), n in sold.items()]
    got = demand.demand_forecast(spark.createDataFrame(rows, SOLD)).collect()
    return {(r.product_category_en, r.demand_month.year * 12 + r.demand_month.month - 1): (r.actual_items, r.forecast_items) for r in got}


def test_demand_follows_season_and_growth(spark):
    first = 2022 * 12
    season = lambda m: 3 if m % 12 == 10 else 1
    sold = {(c, first + m): size * season(m) for m in range(47) for c, size in (("toys", 40), ("Toys", 10))}  # the latest month is November
    sold["new", first + 46] = 7
    got = _demand(spark, sold)
    assert {m for _, m in got} == set(range(first + 44, first + 50)) and len(got) == 18
    assert got["toys", first + 46] == (120, pytest.approx(120)) and got["Toys", first + 45] == (10, pytest.approx(10))
    assert got["toys", first + 47] == (None, pytest.approx(40)) and got["new", first + 45] == (0, 0.0) and got["new", first + 48][1] > 0
    # what is forecast for the latest months doesn't depend on them
    changed = _demand(spark, {k: 9 * n if k[1] >= first + 44 else n for k, n in sold.items()})
    assert all(changed[k][1] == got[k][1] for k in got if k[1] <= first + 46)


def test_demand_without_a_year_of_history(spark):
    got = _demand(spark, {("a", 24_300): 5, ("a", 24_302): 4})
    assert got["a", 24_300] == (5, 0.0) and got["a", 24_301] == (0, 0.0) and got["a", 24_303] == (None, pytest.approx(3.0))
    assert not _demand(spark, {})


def _series(spark, changed_from: int | None = None):
    rng, start = random.Random(3), dt.date(2023, 1, 2)
    rows = []
    for name, first in (("long", 0), ("flat", 0), ("new", 880)):
        for k in range(first, 900):
            move = 0.0 if name == "flat" else rng.gauss(0, 1 + math.sin(k / 60) / 2)
            rows.append((name, start + dt.timedelta(days=k), None if k == first else move * (5 if changed_from is not None and k >= changed_from else 1)))
    return spark.createDataFrame(rows, "index_name string, trade_date date, daily_return_pct double")


def test_volatility_forecast_sees_only_the_past(spark):
    run = lambda daily: {(r.index_name, r.trade_date): (r.predicted_vol_21d, r.realised_vol_21d) for r in volatility_forecast.forecast(*volatility_forecast.split_cases(volatility_forecast.volatility_cases(daily))).collect()}
    got, changed = run(_series(spark)), run(_series(spark, changed_from=850))
    day = lambda k: dt.date(2023, 1, 2) + dt.timedelta(days=k)
    assert all(p is not None and p >= 0 and math.isfinite(p) for p, _ in got.values()) and ("new", day(880)) in got
    assert got["long", day(878)][1] is not None and got["long", day(879)][1] is None
    before = [k for k in got if k[1] < day(850)]
    assert before and all(got[k][0] == pytest.approx(changed[k][0]) for k in before)
    train, rows = volatility_forecast.split_cases(volatility_forecast.volatility_cases(_series(spark)))
    assert train.agg(F.max("known_on")).first()[0] < rows.agg(F.min("trade_date")).first()[0]
    assert volatility_forecast.forecast(train.limit(0), rows).filter("predicted_vol_21d IS NULL").isEmpty()


def test_volatility_forecast_beats_plain_ones(spark, sf001):
    daily = volatility.index_volatility_daily(spark, sf001).select("index_name", "trade_date", "rolling_vol_21d")
    rows = volatility_forecast.index_volatility_forecast(spark, sf001).join(daily, ["index_name", "trade_date"]).dropna().collect()
    error = sum((r.predicted_vol_21d - r.realised_vol_21d) ** 2 for r in rows)
    assert error < 0.9 * sum((r.rolling_vol_21d - r.realised_vol_21d) ** 2 for r in rows)


def test_deliveries_keep_the_mart_current(spark, tmp_path, monkeypatch):
    orders = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp"
    lines = "order_id string, order_item_id string, price double, freight_value double"
    at = lambda month, day=5: dt.datetime(2024, month, day, tzinfo=UTC)
    first = [("o1", "c", "delivered", at(1)), ("o1", "c", "delivered", at(1)), ("o2", "c", "canceled", at(1)), (None, "c", "delivered", at(1))]
    second = [("o3", "c", None, at(1)), ("o4", "c", "shipped", at(2)), ("no lines", "c", "shipped", at(2))]
    sold = {1: [("o1", "1", 10.0, 0.5), ("o2", "1", 3.0, 0.0)], 2: [("o3", "1", 1.25, 0.0), ("o4", "1", 2.0, 0.0), (None, "1", 9.0, 0.0)]}
    offer = lambda month, rows: deliveries.add_delivery(spark, "made_up_deliveries", dt.date(2024, month, 1), spark.createDataFrame(rows, orders), spark.createDataFrame(sold[month], lines), str(tmp_path))
    months = lambda: {r.order_purchase_month.month: (r.total_orders, r.total_revenue) for r in spark.table("made_up_deliveries.revenue_monthly").collect()}
    log = lambda: sorted(tuple(r)[2:] for r in deliveries.revenue_changes(spark, "made_up_deliveries").collect())

    offer(1, first)
    assert months() == {1: (1, 21.0)}  # a repeated order row counts again in revenue, not in orders
    with monkeypatch.context() as broken:
        broken.setattr(deliveries.revenue, "monthly_growth", lambda totals: totals.select(F.raise_error(F.lit("made-up failure")).alias("x")))
        with pytest.raises(Exception, match="made-up failure"):
            offer(2, second)
    assert months() == {1: (1, 21.0)}
    offer(2, second)
    assert months() == {1: (2, 22.25), 2: (1, 2.0)}
    expected = log()
    offer(1, first)
    assert months() == {1: (2, 22.25), 2: (1, 2.0)} and log() == expected == [(1, 1, 2.0), (1, 1, 21.0), (1, 2, 22.25)]
