"""Every query with stated SQL matches it at sf0.01 (multiset, float tolerance)."""

import pytest

from strata.oracle import oracle_queries
from strata.plans import audits
from strata.plans.commerce import customers, delivery, geo, ingest as commerce_ingest, segments, sellers, service, sourcing
from strata.plans.market import benchmark, checks, features, ingest as market_ingest, risk, rotation, series, trends, volatility
from tests.compare import compare, duck

QUERIES = {
    "table_row_counts": audits.table_row_counts,
    "column_profile": audits.column_profile,
    "orphan_rows": audits.orphan_rows,
    "key_uniqueness": audits.key_uniqueness,
    "geo_zip_centroids": geo.geo_zip_centroids,
    "customer_geo": geo.customer_geo,
    "seller_geo": geo.seller_geo,
    "delivery_orders": delivery.delivery_orders,
    "order_seller_rollup": delivery.order_seller_rollup,
    "delivery_order_seller": delivery.delivery_order_seller,
    "delivery_state_month": delivery.delivery_state_month,
    "delivery_seller_state_month": delivery.delivery_seller_state_month,
    "delivery_corridor_month": delivery.delivery_corridor_month,
    "delivery_hotspots": delivery.delivery_hotspots,
    "delivery_exec_summary": delivery.delivery_exec_summary,
    "market_bronze_ingest": market_ingest.market_bronze_ingest,
    "commerce_bronze_ingest": commerce_ingest.commerce_bronze_ingest,
    "table_write_readback": market_ingest.table_write_readback,
    "index_monthly_trends": trends.index_monthly_trends,
    "index_yearly_trends": trends.index_yearly_trends,
    "ytd_returns": trends.ytd_returns,
    "trends_exec_summary": trends.trends_exec_summary,
    "volatility_monthly_summary": volatility.volatility_monthly_summary,
    "volatility_exec_summary": volatility.volatility_exec_summary,
    "sector_monthly_performance": rotation.sector_monthly_performance,
    "sector_leaders_laggards": rotation.sector_leaders_laggards,
    "sector_exec_summary": rotation.sector_exec_summary,
    "vix_daily_clean": series.vix_daily_clean,
    "index_daily_unified": series.index_daily_unified,
    "index_trends_daily": series.index_trends_daily,
    "index_volatility_daily": volatility.index_volatility_daily,
    "sector_monthly_returns": rotation.sector_monthly_returns,
    "forecast_features_daily": features.forecast_features_daily,
    "return_distribution_stats": features.return_distribution_stats,
    "dq_warn_report": checks.dq_warn_report,
    "order_totals": segments.order_totals,
    "trailing_12m_orders": segments.trailing_12m_orders,
    "customer_value_percentile": segments.customer_value_percentile,
    "customer_order_volume": segments.customer_order_volume,
    "customer_segmentation": segments.customer_segmentation,
    "repeat_customers": segments.repeat_customers,
    "segment_sizes": segments.segment_sizes,
    "percentile_band": segments.percentile_band,
    "top_spenders": segments.top_spenders,
    "customer_drilldown": segments.customer_drilldown,
    "review_delay_impact": service.review_delay_impact,
    "seller_delivery_scorecard": service.seller_delivery_scorecard,
    "review_complaint_words": service.review_complaint_words,
    "index_drawdown_episodes": risk.index_drawdown_episodes,
    "sector_breadth_daily": risk.sector_breadth_daily,
    "category_affinity": customers.category_affinity,
    "customer_cohort_value": customers.customer_cohort_value,
    "customer_profile": customers.customer_profile,
    "sourcing_distance": sourcing.sourcing_distance,
    "seller_churn": sellers.seller_churn,
    "index_benchmark_beta": benchmark.index_benchmark_beta,
    "sector_rotation_backtest": benchmark.sector_rotation_backtest,
}

ORACLES = oracle_queries()
NAMES = sorted(n for n in ORACLES if n in QUERIES)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, con, name):
    compare(QUERIES[name](spark, sf001), con, ORACLES[name], name)
