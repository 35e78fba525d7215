"""Hand-computed cases for the commerce operators on small rows built here.

Ids, names and amounts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import percent_rank_by_value
from strata.plans.commerce import delivery, segments

UTC = dt.timezone.utc


def ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )


def _fact(spark, rows):
    """(order_id, month, revenue, state, type) recognised order rows."""
    return spark.createDataFrame(rows, "order_id string, order_purchase_month date, revenue_total double, "
                                       "customer_state string, primary_payment_type string").withColumns({
        "is_revenue_recognised": F.lit(1), "customer_unique_id": F.col("order_id"),
        "installments_max": F.lit(1), "order_purchase_date": F.col("order_purchase_month"),
    })


def test_delivery_buckets(spark):
    est = ts(2024, 3, 10, 0)
    rows = []
    for i, delta in enumerate([-1, 0, 1, 3, 4, 7, 8]):
        rows.append((f"o{i}", "c", "delivered", ts(2024, 3, 1), None, ts(2024, 3, 2),
                     est + dt.timedelta(days=delta, hours=20), est))
    rows += [("n1", "c", "shipped", ts(2024, 3, 1), None, None, None, est),
             ("n2", "c", "delivered", ts(2024, 3, 1), None, None, None, est),
             ("n3", "c", "delivered", ts(2024, 3, 1), None, None, ts(2024, 3, 5), None),
             ("n4", "c", None, ts(2024, 3, 1), None, None, ts(2024, 3, 5), est)]
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                          "customer_city_std string, customer_state string, customer_lat double, "
                                          "customer_lng double")
    got = {r.order_id: r for r in delivery.delivery_facts(_orders(spark, rows), customers).collect()}
    assert [got[f"o{i}"].delivery_status_bucket for i in range(7)] == [
        "early", "on_time", "late_1_3_days", "late_1_3_days", "late_4_7_days", "late_4_7_days", "late_8_plus_days"]
    assert [got[f"o{i}"].is_late for i in range(3)] == [0, 0, 1]
    assert got["n1"].delivery_status_bucket == "not_delivered"
    assert got["n2"].delivery_status_bucket == "delivery_timestamp_missing"
    assert got["n3"].delivery_status_bucket == "estimated_timestamp_missing"
    assert got["n4"].delivery_status_bucket is None  # NULL status with both times present
    assert delivery.delivery_snapshot(delivery.delivery_facts(_orders(spark, rows), customers).limit(0)).collect()[0][0] == 0


def test_percent_rank_matches_definition(spark):
    values = [None, None, 1.0, 2.0, 2.0, 3.0, 10.0, 10.0, 10.0, -4.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.p for r in percent_rank_by_value(df, "v", "p", buckets=3).collect()}
    n = len(values)
    for i, v in enumerate(values):
        smaller = sum(1 for w in values if (v is not None and (w is None or w < v)))
        assert got[i] == pytest.approx(smaller / (n - 1))
    single = spark.createDataFrame([(1, 5.0)], "id int, v double")
    assert percent_rank_by_value(single, "v", "p").collect()[0].p == 0.0


def test_personas_cover_all_nine_pairs(spark):
    rows = []
    for value in ("High", "Medium", "Low"):
        for volume in ("High", "Medium", "Low"):
            rows.append((f"{value}-{volume}", value, volume))
    v = spark.createDataFrame([(r[0], 1.0, 0.5, 50.0, r[1]) for r in rows],
                              "customer_unique_id string, total_price_unique_cust double, spend_percentile double, "
                              "spend_percentile_100 double, value_segment string")
    q = spark.createDataFrame([(r[0], 1, r[2]) for r in rows], "customer_unique_id string, order_volume long, volume_segment string")
    got = {r.customer_unique_id: r.customer_persona for r in segments.personas(v, q).collect()}
    assert got == {
        "High-High": "VIP", "High-Medium": "VIP", "High-Low": "VIP",
        "Medium-High": "Core Customer", "Medium-Medium": "Core Customer", "Medium-Low": "Casual Buyer",
        "Low-High": "Core Customer", "Low-Medium": "Casual Buyer", "Low-Low": "Casual Buyer",
    }


def test_trailing_window_is_calendar_months_from_midnight(spark):
    orders = _orders(spark, [
        ("a", "c1", "delivered", ts(2024, 2, 29, 15), None, None, None, None),
        ("b", "c1", "DELIVERED", ts(2023, 2, 28, 0), None, None, None, None),
        ("c", "c1", "delivered", ts(2023, 2, 27, 23), None, None, None, None),
        ("d", "c1", " delivered", ts(2024, 1, 1), None, None, None, None),
    ])
    totals = spark.createDataFrame([("a", 10.0)], "order_id string, total_price double")
    buyers = spark.createDataFrame([("c1", "u1")], "customer_id string, customer_unique_id string")
    got = {r.order_id for r in segments.trailing_orders(orders, totals, buyers).collect()}
    assert got == {"a", "b"}


def test_drilldown_counts_each_order_once(spark):
    buyers = spark.createDataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2")],
                                   "customer_id string, customer_unique_id string")
    orders = _orders(spark, [("o1", "c1", "delivered", ts(2024, 1, 1), None, None, None, None),
                             ("o1", "c1", "delivered", ts(2024, 1, 1), None, None, None, None),
                             ("o2", "c2", "shipped", ts(2024, 1, 2), None, None, None, None),
                             ("o3", "c3", "delivered", ts(2024, 1, 3), None, None, None, None)])
    lines = spark.createDataFrame([("o1", 10.0, 1.0), ("o1", None, 2.0), ("o3", 5.0, 1.0)],
                                  "order_id string, price double, freight_value double")
    payments = spark.createDataFrame([("o1", 13.0), ("o1", 0.5)], "order_id string, payment_value double")
    person = spark.createDataFrame([("u1",)], "_person string")
    got = {r.order_id: r for r in segments.drilldown(person, buyers, orders, lines, payments).collect()}
    assert set(got) == {"o1", "o2"}
    assert (got["o1"].n_lines, got["o1"].items_value, got["o1"].n_payments, got["o1"].payments_value) == (2, 13.0, 2, 13.5)
    assert (got["o2"].n_lines, got["o2"].items_value, got["o2"].n_payments, got["o2"].payments_value) == (0, None, 0, None)
    busiest = segments.busiest_person(buyers).collect()[0]._person
    assert busiest == "u1"


def test_zip_centroids_parse_prefixes_and_coordinates(spark):
    import math

    from strata.plans.commerce import geo

    # Made-up geolocation points with padded, re-cased and unreadable values.
    points = spark.createDataFrame(
        [("01310", "-23.5", "-46.6", " Sao Paulo", "qa "), ("1310", "-23.7", "-46.8", "são paulo", "QA"),
         ("1310", "-23,5501", "x", "abc", "QA"), ("2000", "NaN", "-40.0", "Rio", "QB"), ("bad", "1", "1", "x", "QA")],
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
        "geolocation_city string, geolocation_state string",
    )
    got = {(r.zip_code_prefix, r.geo_state): r for r in geo.zip_centroids(points).collect()}
    assert set(got) == {(1310, "QA"), (2000, "QB")}
    assert got[(1310, "QA")].avg_lat == pytest.approx(-23.6) and got[(1310, "QA")].avg_lng == pytest.approx(-46.7)
    assert got[(1310, "QA")].geo_city == "abc"
    assert math.isnan(got[(2000, "QB")].avg_lat)
    buyers = spark.createDataFrame([("c1", "u1", 1310, " Campinas ", "qa"), ("c2", "u2", 9999, "X", "QA")],
                                   "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                                   "customer_city string, customer_state string")
    dims = {r.customer_id: r for r in geo.customer_dimension(buyers, geo.zip_centroids(points)).collect()}
    assert dims["c1"].customer_city_std == "campinas" and dims["c1"].customer_state == "QA"
    assert dims["c1"].customer_lat == pytest.approx(-23.6) and dims["c2"].customer_lat is None


def test_delivered_order_without_purchase_time_stops(spark):
    # made-up orders: one delivered without a purchase time
    orders = spark.sql("select 'a' order_id, 'c' customer_id, 'delivered' order_status, timestamp'2024-01-02' order_purchase_timestamp union all select 'b', 'd', 'delivered', null")
    totals = spark.sql("select 'a' order_id, cast(1 as double) total_price")
    buyers = spark.sql("select 'c' customer_id, 'p' customer_unique_id")
    with pytest.raises(Exception, match="delivered orders"):
        segments.trailing_orders(orders, totals, buyers).collect()
