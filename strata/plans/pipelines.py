"""Full refreshes of both products: raw → clean → mart tables in dependency order.

Each table is written once as a named table (database per product and
layer) and later tables read the written table back, so every plan starts
from stored files rather than re-deriving its inputs, and lineage stays short.
Tables that do not depend on each other are written concurrently, in waves.
A refresh writes each table in full before its name is pointed to the new files.
Every table is checked as it is written, by the rules in ``strata.plans.rules``:
some stop the refresh, some keep rows out of the table, which are stored with the
names of the rules they broke in the ``<product>_rejected`` database, and some
only count (``strata.operators.quality.warnings`` returns these counts by table name).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import expect_fail, expect_warn, violation_counts
from strata.operators.quality import all_pass
from strata.plans.commerce import delivery, geo, revenue, segments
from strata.plans.commerce.ingest import commerce_raw_tables
from strata.plans.market import features, rotation, series, trends, volatility
from strata.plans.market.ingest import store_market_raw
from strata.plans.rules import DROP, FATAL, WARN, rule_report
from strata.sources import write_checked_table, write_table


class Publisher:
    """Writes tables under ``root`` and records what it wrote.

    ``wave`` writes a set of tables that do not depend on each other as
    concurrent Spark jobs (``parallelism`` at a time), so small tables do not
    wait for each other; waves run in dependency order.
    """

    def __init__(self, spark: SparkSession, product: str, root: str | None, parallelism: int = 4):
        self.spark = spark
        self.product = product
        self.root = root
        self.parallelism = parallelism
        self.written: list[tuple[str, str]] = []
        for layer in ("bronze", "silver", "gold"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {product}_{layer}")

    def _write(self, layer: str, name: str, df: DataFrame, mode: str) -> DataFrame:
        drop = DROP.get(name, {})
        checked = expect_warn(expect_fail(df, FATAL.get(name, {}), name), WARN.get(name, {}), name, among=all_pass(drop))
        table, comment, properties = f"{self.product}_{layer}.{name}", f"{self.product} {layer} table {name}", {"quality": layer}
        if drop:
            return write_checked_table(checked, table, f"{self.product}_rejected.{name}", drop, comment, properties, self.root)
        return write_table(checked, table, comment, properties, self.root, mode=mode)

    def wave(self, tables: dict[tuple[str, str], DataFrame], modes: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Write ``{(layer, name): df}`` concurrently; returns the tables read back by name."""
        modes = modes or {}
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            futures = {
                (layer, name): pool.submit(self._write, layer, name, df, modes.get(name, "overwrite"))
                for (layer, name), df in tables.items()
            }
            out = {name: future.result() for (layer, name), future in futures.items()}
        self.written += [(layer, f"{self.product}_{layer}.{name}") for layer, name in tables]
        return out

    def rule_report(self) -> DataFrame:
        """How the rules of the written tables were kept, counted in what is stored."""
        ruled = {name.split(".")[1]: name for _, name in self.written if name.split(".")[1] in {*WARN, *DROP}}
        tables = {short: self.spark.table(name) for short, name in ruled.items()}
        rejected = {name: self.spark.table(f"{self.product}_rejected.{name}") for name in DROP if name in tables}
        return rule_report(tables, rejected)

    def summary(self) -> DataFrame:
        parts = [
            self.spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
            )
            for layer, t in self.written
        ]
        return reduce(DataFrame.unionByName, parts)


def run_market_refresh(spark: SparkSession, base_dir: str, root: str | None = None, parallelism: int = 4) -> Publisher:
    """Write every market table under ``root`` (default: the warehouse); returns the publisher with what it wrote."""
    pub = Publisher(spark, "market", root, parallelism)
    bronze = store_market_raw(spark, base_dir, root)
    pub.written += [("bronze", name) for name in bronze.tables]
    registry = spark.read.parquet(f"{base_dir.rstrip('/')}/index_registry.parquet")

    t = pub.wave({
        ("silver", "vix_daily_clean"): series.clean_vix(bronze.vix),
        ("silver", "index_daily_unified"): series.unify_bars(bronze.bars, registry),
    })
    vix, unified = t["vix_daily_clean"], t["index_daily_unified"]
    daily = pub.wave({("silver", "index_trends_daily"): series.trend_daily(unified)})["index_trends_daily"]
    t = pub.wave({
        ("silver", "index_volatility_daily"): volatility.volatility_daily(daily, vix),
        ("silver", "sector_monthly_returns"): rotation.sector_monthly(daily),
        ("gold", "index_monthly_trends"): trends.monthly_trends(daily),
        ("gold", "ytd_returns"): trends.ytd_returns_of(daily),
        ("gold", "forecast_features_daily"): features.feature_matrix(daily, vix),
        ("gold", "return_distribution_stats"): features.return_distribution(daily),
    })
    vol, sector = t["index_volatility_daily"], t["sector_monthly_returns"]
    t2 = pub.wave({
        ("gold", "index_volatility_daily"): vol,
        ("gold", "index_yearly_trends"): trends.yearly_trends(t["index_monthly_trends"]),
        ("gold", "trends_exec_summary"): trends.trends_summary(daily, t["ytd_returns"]),
        ("gold", "volatility_monthly_summary"): volatility.volatility_monthly(vol),
        ("gold", "volatility_exec_summary"): volatility.volatility_summary(vol),
        ("gold", "sector_monthly_performance"): rotation.sector_performance(sector),
        ("gold", "dq_warn_report"): reduce(DataFrame.unionByName, [
            violation_counts(vix, series.VIX_RULES, "vix_daily_clean"),
            violation_counts(unified, series.OHLC_RULES, "index_daily_unified"),
            violation_counts(daily, series.RETURN_RULES, "index_trends_daily"),
            violation_counts(vol, volatility.TRUE_RANGE_RULES, "index_volatility_daily"),
            violation_counts(sector, rotation.MONTHLY_RULES, "sector_monthly_returns"),
        ]),
    })
    perf = t2["sector_monthly_performance"]
    pub.wave({
        ("gold", "sector_leaders_laggards"): rotation.leaders_laggards(perf),
        ("gold", "sector_exec_summary"): rotation.sector_summary(perf),
    })
    return pub


def run_commerce_refresh(spark: SparkSession, base_dir: str, root: str | None = None, parallelism: int = 4) -> Publisher:
    """Write every commerce table under ``root`` (default: the warehouse); returns the publisher with what it wrote."""
    pub = Publisher(spark, "commerce", root, parallelism)
    raw = commerce_raw_tables(spark, base_dir)
    b = pub.wave({("bronze", name): src.table for name, src in raw.items()},
                 {name: src.entry.load_mode for name, src in raw.items()})

    t = pub.wave({
        ("silver", "geo_zip_centroids"): geo.zip_centroids(b["zip_geo"]),
        ("silver", "payments_clean"): revenue.payments_of_orders(b["order_payments"]),
        ("silver", "product_catalog"): revenue.catalog(b["products"], b["category_names"]),
        ("silver", "order_totals"): segments.order_totals_of(raw["order_lines"].source),
    })
    t.update(pub.wave({
        ("silver", "customer_geo"): geo.customer_dimension(b["buyers"], t["geo_zip_centroids"]),
        ("silver", "seller_geo"): geo.seller_dimension(b["merchants"], t["geo_zip_centroids"]),
        ("silver", "payments_per_order"): revenue.payments_rollup(t["payments_clean"]),
        ("silver", "order_items_revenue"): revenue.lines_with_category(b["order_lines"], t["product_catalog"]),
    }))
    t.update(pub.wave({
        ("silver", "items_per_order"): revenue.items_rollup(t["order_items_revenue"]),
        ("silver", "delivery_orders"): delivery.delivery_facts(b["shop_orders"], t["customer_geo"]),
        ("silver", "order_seller_rollup"): delivery.seller_rollup(b["order_lines"], t["seller_geo"]),
        ("silver", "trailing_12m_orders"): segments.trailing_orders(b["shop_orders"], t["order_totals"], b["buyers"]),
    }))
    facts = t["delivery_orders"]
    t.update(pub.wave({
        ("silver", "orders_revenue"): revenue.order_revenue_of_facts(facts, t["items_per_order"], t["payments_per_order"]),
        ("silver", "delivery_order_seller"): delivery.order_seller_base(t["order_seller_rollup"], facts),
        ("silver", "customer_value_percentile"): segments.value_segments(t["trailing_12m_orders"]),
        ("silver", "customer_order_volume"): segments.volume_segments(t["trailing_12m_orders"]),
        ("gold", "delivery_state_month"): delivery.by_customer_state_month(facts),
        ("gold", "delivery_hotspots"): delivery.hotspots(facts),
        ("gold", "delivery_exec_summary"): delivery.delivery_snapshot(facts),
    }))
    orders_rev = t["orders_revenue"]
    t.update(pub.wave({
        ("gold", "revenue_monthly"): revenue.monthly_revenue(orders_rev),
        ("gold", "revenue_by_category_month"): revenue.revenue_by_category(t["order_items_revenue"], orders_rev),
        ("gold", "revenue_by_state_month"): revenue.revenue_by_state(orders_rev),
        ("gold", "revenue_by_payment_type_month"): revenue.revenue_by_payment_type(orders_rev),
        ("gold", "delivery_seller_state_month"): delivery.by_seller_state_month(t["delivery_order_seller"]),
        ("gold", "delivery_corridor_month"): delivery.by_corridor_month(t["delivery_order_seller"]),
        ("gold", "customer_segmentation"): segments.personas(
            t["customer_value_percentile"], t["customer_order_volume"]),
    }))
    pub.wave({("gold", "revenue_exec_summary"): revenue.revenue_summary(
        orders_rev, t["revenue_by_category_month"], t["revenue_by_state_month"], t["revenue_by_payment_type_month"])})
    return pub


def market_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh every market table; returns (layer, table_name, row_count) per table."""
    return run_market_refresh(spark, base_dir, root).summary()


def commerce_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh every commerce table; returns (layer, table_name, row_count) per table."""
    return run_commerce_refresh(spark, base_dir, root).summary()


def refresh_rule_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh both products; returns how many rows of each table each of its rules checked and found wrong."""
    market, commerce = (run(spark, base_dir, root) for run in (run_market_refresh, run_commerce_refresh))
    return market.rule_report().unionByName(commerce.rule_report())
