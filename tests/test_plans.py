"""Plan shape and invariance checks.

* No query runs Python code per row or per batch (no Python UDF nodes).
* A window without a partition key (one task) only reads an aggregated or
  top-k input, never raw rows.
* Results do not depend on input partitioning, and adding a series leaves
  every other series' window results unchanged.
"""

import pytest
from pyspark.sql import functions as F

from strata.plans import audits
from strata.plans.commerce import delivery, segments, service
from strata.plans.market import features, risk, rotation, series, trends, volatility

PYTHON_NODES = {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas"}
REDUCING_NODES = {"HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject", "GlobalLimit",
                  "CollectLimit"}

QUERIES = [
    series.index_trends_daily, trends.index_monthly_trends, trends.trends_exec_summary,
    volatility.volatility_monthly_summary, volatility.volatility_exec_summary, rotation.sector_leaders_laggards,
    rotation.sector_exec_summary, features.forecast_features_daily, features.return_distribution_stats,
    risk.index_drawdown_episodes,
    delivery.delivery_hotspots, delivery.delivery_corridor_month,
    delivery.delivery_exec_summary, segments.customer_value_percentile, segments.top_spenders,
    segments.customer_drilldown, audits.key_uniqueness,
    service.seller_delivery_scorecard,
]


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


@pytest.mark.parametrize("job", QUERIES, ids=lambda f: f.__name__)
def test_plan_shape(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan()
    names = [n.nodeName() for n in _walk(plan)]
    assert not PYTHON_NODES & set(names), f"python nodes in {job.__name__}"
    for node in _walk(plan):
        if node.nodeName() == "Window" and node.partitionSpec().size() == 0:
            below = {n.nodeName() for n in _walk(node)}
            assert below & REDUCING_NODES, f"{job.__name__}: unpartitioned window over unreduced rows"


def _rows(df):
    """Rows with floats rounded to 9 significant digits: means may differ in the
    last bits with the order in which partial sums are combined."""
    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_monthly_trends_ignore_partitioning(spark, sf001):
    daily = series.trends_from(spark, sf001)
    plain = trends.monthly_trends(daily)
    shuffled = trends.monthly_trends(daily.repartition(7, F.rand(seed=3)))
    assert _rows(plain) == _rows(shuffled)


def test_adding_a_series_changes_no_other_series(spark, sf001):
    daily = series.trends_from(spark, sf001)
    # A made-up extra series: the benchmark's closes shifted by one day under a new name.
    extra = daily.filter(F.col("index_name") == "QX 50").withColumn("index_name", F.lit("QX EXTRA")).withColumn(
        "trade_date", F.date_add("trade_date", 1)
    )
    base_vol = volatility.rolling_volatility(daily)
    more_vol = volatility.rolling_volatility(daily.unionByName(extra)).filter(F.col("index_name") != "QX EXTRA")
    cols = ["index_name", "trade_date", "rolling_vol_21d", "rolling_vol_63d"]
    assert _rows(base_vol.select(*cols)) == _rows(more_vol.select(*cols))


def test_scorecard_counts_each_order_once(spark, sf001):
    rows = service.seller_delivery_scorecard(spark, sf001)
    assert rows.where("delivered_orders > total_orders OR handovers_checked > total_orders").isEmpty()
