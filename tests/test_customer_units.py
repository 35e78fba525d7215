"""Customer, seller and benchmark marts on small rows built here, against plain computations.

Ids, names, amounts and prices below are made up for the tests.
"""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.plans.commerce import customers, late_risk, sellers
from strata.plans.market import benchmark

UTC = dt.timezone.utc


def test_affinity_counts_every_pair_once(spark):
    rng = random.Random(4)
    names = ["a", "B", "é", "z z", "unknown", *(f"c{k}" for k in range(12))]
    rows = [(f"o{rng.randrange(90)}", rng.choice(names)) for _ in range(300)]
    rows += [("all", name) for name in names] * 2  # one person bought every category, twice
    owner = {order: None if order == "o0" else f"p{hash_of % 30}" for hash_of, order in enumerate(sorted({o for o, _ in rows}))}
    got = customers.affinity(spark.createDataFrame(rows, "order_id string, product_category_en string"), spark.createDataFrame(list(owner.items()), "order_id string, customer_unique_id string"))
    bought = {}
    for order, name in rows:
        if owner[order] and name != "unknown":
            bought.setdefault(name, set()).add(owner[order])
    people = set.union(*bought.values())
    expected = {(a, b): (len(bought[a]), len(bought[b]), len(bought[a] & bought[b])) for a, b in combinations(sorted(bought), 2) if bought[a] & bought[b]}
    found = got.collect()
    assert {(r.category_a, r.category_b): (r.customers_a, r.customers_b, r.customers_both) for r in found} == expected and len(found) == len(expected)
    assert all(r.lift == pytest.approx(r.customers_both * len(people) / (r.customers_a * r.customers_b)) for r in found)


def test_cohorts_have_months_without_purchases(spark):
    rows = [("p1", dt.date(2024, 1, 1), 10.0), ("p1", dt.date(2024, 4, 1), 5.0), ("p2", dt.date(2024, 1, 1), 1.5), ("p3", dt.date(2024, 3, 1), 2.0)]
    got = customers.cohort_value(spark.createDataFrame(rows, "customer_unique_id string, order_purchase_month date, revenue_total double")).collect()
    table = {(r.cohort_month.month, r.months_since_first): (r.cohort_size, r.active_customers, r.revenue, r.cumulative_revenue_per_customer) for r in got}
    assert table == {(1, 0): (2, 2, 11.5, 5.75), (1, 1): (2, 0, 0.0, 5.75), (1, 2): (2, 0, 0.0, 5.75), (1, 3): (2, 1, 5.0, 8.25), (3, 0): (1, 1, 2.0, 2.0), (3, 1): (1, 0, 0.0, 2.0)}


def test_preferred_payment_ties(spark):
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    orders = spark.createDataFrame([("o1", "p1", day(1)), ("o2", "p1", day(2)), ("o3", "p2", day(1)), ("o4", "p3", day(1))], "order_id string, customer_unique_id string, bought_at timestamp")
    payments = [
        ("o1", 1, "boleto", 5.0), ("o1", 2, "boleto", 5.0), ("o2", 1, "voucher", 10.001),  # equal to the cent: the later purchase wins
        ("o3", 1, "boleto", 5.0), ("o3", 2, "voucher", 5.0),  # same purchase: the later payment
        ("o4", 1, "voucher", 5.0), ("o4", 1, "boleto", 5.0),  # same payment: the smallest name
    ]
    got = customers.preferred_payment(spark.createDataFrame(payments, "order_id string, payment_sequential int, payment_type string, payment_value double"), orders)
    assert {r.customer_unique_id: r.preferred_payment_type for r in got.collect()} == {"p1": "voucher", "p2": "voucher", "p3": "boleto"}


def test_churn_against_plain_counts(spark):
    rng = random.Random(5)
    day = lambda m: dt.datetime(2024 + m // 12, m % 12 + 1, rng.randint(1, 28), tzinfo=UTC)
    orders, lines, handed = [], [], []
    for k in range(160):
        m = rng.randrange(14)
        promised, late = day(m + 1), rng.choice([-3, 0, 4, None])
        orders.append((f"o{k}", rng.choice(["delivered", " Delivered", "shipped", None]), day(m), promised if late is None else promised + dt.timedelta(days=late), promised if late is not None else None))
        for seller in rng.sample(["s1", "s2", "s3", None, "leaves" if m < 6 else "s4"], 2):
            due = day(m)
            lines += [(f"o{k}", seller, due), (f"o{k}", seller, due - dt.timedelta(days=1))]
            if seller and rng.random() < 0.9:
                handed.append((f"o{k}", seller, rng.choice([due + dt.timedelta(hours=h) for h in (-1, 0, 1)] + [None])))
    frames = [
        spark.createDataFrame(orders + orders[:9], "order_id string, order_status string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"),
        spark.createDataFrame(lines + lines[:9], "order_id string, seller_id string, shipping_limit_date timestamp"),
        spark.createDataFrame(handed + handed[:9], "order_id string, seller_id string, handed_over_at timestamp"),
    ]
    month = lambda t: t.year * 12 + t.month - 1
    facts = {o[0]: (month(o[2]), None if (o[1] or "").strip().lower() != "delivered" or None in o[3:] else (o[3].date() - o[4].date()).days > 0) for o in orders}
    due = {}
    for order, seller, when in lines:
        if seller:
            due[order, seller] = max(when, due.get((order, seller), when))
    given = {(o, s): t for o, s, t in handed if t}
    active = {(s, facts[o][0]) for o, s in due}
    latest = max(m for m, _ in facts.values())
    share = lambda flags: sum(flags) / len(flags) if flags else None
    expected = {}
    for s, m in active:
        if m + 3 <= latest:
            own = [(o, t) for (o, x), t in due.items() if x == s and m - 2 <= facts[o][0] <= m]
            expected[s, m] = (
                not any((s, m + k) in active for k in (1, 2, 3)), len(own),
                share([given[o, s] > t for o, t in own if (o, s) in given]), share([facts[o][1] for o, _ in own if facts[o][1] is not None]),
            )
    got = {(r.seller_id, month(r.active_month)): tuple(r)[2:] for r in sellers.churn(*frames).collect()}
    assert got == expected and any(churned for churned, *_ in got.values())


def test_beta_of_benchmark_and_of_a_constant_series(spark):
    days = [dt.date(2024, 1, d) for d in range(2, 12)]
    moves = [0.5, -1.0, 2.0, None, 0.25, 1.0, -2.0, 0.0, 0.5, 1.5]
    rows = [(name, d, value) for d, m in zip(days, moves, strict=True) for name, value in (("QX 50", m), ("twice", m and 2 * m), ("flat", 0.1))]
    rows.append(("once", days[0], 1.0))
    got = {r.index_name: r for r in benchmark.benchmark_beta(spark.createDataFrame(rows, "index_name string, trade_date date, daily_return_pct double")).collect()}
    assert tuple(got["QX 50"])[2:] == pytest.approx((9, 1.0, 1.0, 0.0)) and got["twice"].beta == pytest.approx(2.0)
    assert got["flat"].beta == pytest.approx(0.0) and got["flat"].correlation is None
    assert tuple(got["once"])[2:] == (1, None, None, None)


def test_backtest_holds_what_led_the_month_before(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 5)]  # April is missing
    closes = {"QX 50": [100.0, 110.0, 121.0, 130.0], "s1": [10.0, 12.0, 6.0, 7.0], "s2": [10.0, 11.0, 22.0, 1.0]}
    signals = {"QX 50": ["leading"] * 4, "s1": ["leading", "lagging", "leading", "leading"], "s2": ["lagging", "leading", "lagging", None]}

    def run(changed: str):
        rows = [(n, "broad" if n == "QX 50" else "sector", m, c, changed if (n, k) == ("s2", 2) else signals[n][k]) for n in closes for k, (m, c) in enumerate(zip(months, closes[n], strict=True))]
        frame = spark.createDataFrame(rows, "index_name string, index_category string, trade_month_date date, month_close double, momentum_signal string")
        return [tuple(r) for r in benchmark.rotation_backtest(frame).orderBy("trade_month_date").collect()]

    got = run("lagging")
    assert [r[:2] for r in got] == [(months[1], 1), (months[2], 1)]
    assert got[0][2:] == pytest.approx((20.0, 10.0, 120.0, 110.0)) and got[1][2:] == pytest.approx((100.0, 10.0, 240.0, 121.0))
    assert run("leading") == got  # this month's signal says nothing about this month


def test_late_risk_beats_the_mean_and_scores_unknown_sellers(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    scored = late_risk.late_delivery_risk(spark, sf001, str(tmp_path / "model")).collect()
    assert scored and len({r.order_id for r in scored}) == len(scored) and all(0 <= r.late_probability <= 1 for r in scored)
    train, held_out = late_risk.split_cases(late_risk.cases_from(spark, sf001))
    last_known, first_held = train.agg(F.max("order_delivered_customer_ts")).first()[0], held_out.agg(F.min("order_purchase_ts")).first()[0]
    assert last_known < first_held and held_out.count() == len(scored)
    share = train.agg(F.avg("is_late")).first()[0]
    error = lambda guess: sum((guess(r) - r.is_late) ** 2 for r in scored) / len(scored)
    assert error(lambda r: r.late_probability) <= 0.9 * error(lambda r: share)
    # an order of which only the dates are known
    facts = spark.sql("select 'new' order_id, timestamp'2026-01-01' order_purchase_ts, cast(null as timestamp) order_approved_ts, timestamp'2026-01-03' order_delivered_carrier_ts, timestamp'2026-01-09' order_estimated_delivery_ts, cast(null as string) customer_state, cast(null as double) customer_lat, cast(null as double) customer_lng")
    shipped = late_risk.parcels(*(spark.createDataFrame([], s) for s in ("order_id string, order_item_id string, product_id string, seller_id string, price double, freight_value double", "product_id string, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int", "seller_id string, seller_lat double, seller_lng double, seller_state string")))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert 0 <= late_risk.late_probability(model, late_risk.pickup_features(facts, shipped)).first().late_probability <= 1
