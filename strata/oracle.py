"""DuckDB SQL stating what each query returns, collected from the modules
that hold the queries. The SQL reads the raw tables as views named after them."""

from __future__ import annotations

from strata.plans import audits_sql
from strata.plans.commerce import commerce_sql, customers_sql, sourcing_sql
from strata.plans.market import benchmark_sql, market_sql

# Columns whose values come from a run clock or a scratch path; they are left
# out of the SQL and must be dropped before comparing.
CLOCK_COLUMNS = {"ingestion_ts", "ingest_ts", "kpi_generated_ts", "source_path"}

# Columns that are approximate by definition (sketch quantiles and the flag
# derived from one); compared by rank tolerance, not value. Delivery medians
# are computed exactly and compared as values.
APPROXIMATE_COLUMNS = {
    "volatility_monthly_summary": {"instability_flag"},
    "return_distribution_stats": {"percentile_5th", "percentile_25th", "percentile_75th", "percentile_95th"},
}


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (market_sql, benchmark_sql, commerce_sql, customers_sql, sourcing_sql, audits_sql):
        out.update(module.ORACLES)
    return out
