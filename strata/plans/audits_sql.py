"""DuckDB SQL stating what the source audits return."""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("index_registry", "index_bars", "vol_index_bars", "shop_orders", "buyers", "merchants", "products",
              "category_names", "order_lines", "order_payments", "order_reviews", "zip_geo")
)

COLUMN_PROFILE_SQL = """
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name,
       count(*) FILTER (WHERE payment_value < 0) AS negative_count, count(*) FILTER (WHERE payment_value IS NULL) AS null_count,
       min(payment_value) AS min_value, max(payment_value) AS max_value,
       CAST(NULL AS TIMESTAMPTZ) AS min_ts, CAST(NULL AS TIMESTAMPTZ) AS max_ts FROM order_payments
UNION ALL
SELECT 'order_lines', 'price', count(*) FILTER (WHERE price < 0), count(*) FILTER (WHERE price IS NULL),
       min(price), max(price), NULL, NULL FROM order_lines
UNION ALL
SELECT 'order_lines', 'freight_value', count(*) FILTER (WHERE freight_value < 0),
       count(*) FILTER (WHERE freight_value IS NULL), min(freight_value), max(freight_value), NULL, NULL FROM order_lines
UNION ALL
SELECT 'shop_orders', 'order_purchase_timestamp', NULL, count(*) FILTER (WHERE order_purchase_timestamp IS NULL),
       NULL, NULL, min(order_purchase_timestamp), max(order_purchase_timestamp) FROM shop_orders"""

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS child_table, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN
                        (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM {t}"""
    for t in ("order_payments", "order_lines", "order_reviews")
)

KEY_UNIQUENESS_SQL = r"""
WITH payments_per_order AS (
    SELECT order_id FROM order_payments WHERE order_id IS NOT NULL AND payment_value >= 0 GROUP BY order_id
),
vix_clean AS (
    SELECT CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(Date AS DATE) END AS trade_date
    FROM vol_index_bars WHERE Close > 0
),
vix_kept AS (SELECT * FROM vix_clean WHERE trade_date IS NOT NULL)
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, count(*) AS rows,
       count(DISTINCT order_id) AS distinct_keys, count(*) - count(DISTINCT order_id) AS excess_rows FROM shop_orders
UNION ALL SELECT 'buyers', 'customer_id', count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id) FROM buyers
UNION ALL SELECT 'products', 'product_id', count(*), count(DISTINCT product_id), count(*) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'merchants', 'seller_id', count(*), count(DISTINCT seller_id), count(*) - count(DISTINCT seller_id) FROM merchants
UNION ALL SELECT 'order_lines', 'order_id,order_item_id', count(*),
       count(DISTINCT (order_id, order_item_id)) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL),
       count(*) - count(DISTINCT (order_id, order_item_id)) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
FROM order_lines
UNION ALL SELECT 'payments_per_order', 'order_id', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id)
FROM payments_per_order
UNION ALL SELECT 'vix_daily_clean', 'trade_date', count(*), count(DISTINCT trade_date), count(*) - count(DISTINCT trade_date)
FROM vix_kept"""

ORACLES = {
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "key_uniqueness": KEY_UNIQUENESS_SQL,
}
