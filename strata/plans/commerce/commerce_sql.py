"""DuckDB SQL stating what the commerce queries and audits return, over the
raw tables registered as views under their own names. Money is summed as
DECIMAL(18,2) (all amounts carry two decimals). Clock columns are left out."""

_UTC_DATE = "CAST(({c} AT TIME ZONE 'UTC') AS DATE)"
_MONEY_SUM = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"

BASE_CTE = f"""
orders_kept AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
buyers_kept AS (SELECT * FROM buyers WHERE customer_id IS NOT NULL AND customer_zip_code_prefix > 0),
lines_kept AS (SELECT * FROM order_lines WHERE order_id IS NOT NULL),
centroids AS (
    SELECT TRY_CAST(geolocation_zip_code_prefix AS INTEGER) AS zip_code_prefix,
           upper(trim(geolocation_state)) AS geo_state,
           avg(TRY_CAST(geolocation_lat AS DOUBLE)) AS avg_lat,
           avg(TRY_CAST(geolocation_lng AS DOUBLE)) AS avg_lng,
           min(lower(trim(geolocation_city))) AS geo_city
    FROM zip_geo WHERE TRY_CAST(geolocation_zip_code_prefix AS INTEGER) IS NOT NULL
    GROUP BY 1, 2
),
customer_geo AS (
    SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix,
           lower(trim(b.customer_city)) AS customer_city_std, upper(trim(b.customer_state)) AS customer_state,
           c.avg_lat AS customer_lat, c.avg_lng AS customer_lng
    FROM buyers_kept b LEFT JOIN centroids c
      ON c.zip_code_prefix = b.customer_zip_code_prefix AND c.geo_state = upper(trim(b.customer_state))
),
seller_geo AS (
    SELECT m.seller_id, TRY_CAST(m.seller_zip_code_prefix AS INTEGER) AS seller_zip_code_prefix,
           lower(trim(m.seller_city)) AS seller_city_std, upper(trim(m.seller_state)) AS seller_state,
           c.avg_lat AS seller_lat, c.avg_lng AS seller_lng
    FROM merchants m LEFT JOIN centroids c
      ON c.zip_code_prefix = TRY_CAST(m.seller_zip_code_prefix AS INTEGER) AND c.geo_state = upper(trim(m.seller_state))
    WHERE m.seller_id IS NOT NULL
),
payments_clean AS (
    SELECT order_id, payment_sequential, lower(trim(payment_type)) AS payment_type, payment_installments,
           payment_value
    FROM order_payments WHERE order_id IS NOT NULL AND payment_value >= 0
),
payments_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_type) AS rn
    FROM payments_clean
),
payments_per_order AS (
    SELECT order_id, {_MONEY_SUM.format(c='payment_value')} AS total_payment_value, count(*) AS n_payments,
           max(payment_installments) AS installments_max,
           array_to_string(list_sort(list_distinct(list(payment_type))), ',') AS payment_type_mix,
           max(CASE WHEN rn = 1 THEN payment_type END) AS primary_payment_type
    FROM payments_ranked GROUP BY order_id
),
catalog AS (
    SELECT p.product_id, p.product_category_name, p.product_weight_g, p.product_length_cm,
           p.product_height_cm, p.product_width_cm,
           coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS product_category_en
    FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    WHERE p.product_id IS NOT NULL
),
items AS (
    SELECT l.order_id,
           CASE WHEN regexp_full_match(l.order_item_id, '[0-9]+') THEN TRY_CAST(l.order_item_id AS INTEGER) END
               AS order_item_id,
           l.product_id, l.seller_id, l.price, l.freight_value,
           coalesce(c.product_category_en, 'unknown') AS product_category_en,
           l.price + l.freight_value AS item_total_revenue
    FROM lines_kept l LEFT JOIN catalog c ON c.product_id = l.product_id
    WHERE l.price >= 0 AND l.freight_value >= 0
),
items_per_order AS (
    SELECT order_id, count(*) AS n_items, {_MONEY_SUM.format(c='price')} AS gross_revenue,
           {_MONEY_SUM.format(c='freight_value')} AS freight_total,
           {_MONEY_SUM.format(c='item_total_revenue')} AS revenue_total
    FROM items GROUP BY order_id
),
orders_revenue AS (
    SELECT o.order_id, o.customer_id, lower(trim(o.order_status)) AS order_status,
           o.order_purchase_timestamp AS order_purchase_ts, i.n_items, i.gross_revenue, i.freight_total,
           i.revenue_total, p.total_payment_value, p.n_payments, p.installments_max, p.payment_type_mix,
           p.primary_payment_type, g.customer_unique_id, g.customer_state, g.customer_city_std,
           {_UTC_DATE.format(c='o.order_purchase_timestamp')} AS order_purchase_date,
           CAST(date_trunc('month', {_UTC_DATE.format(c='o.order_purchase_timestamp')}) AS DATE) AS order_purchase_month,
           CAST(year({_UTC_DATE.format(c='o.order_purchase_timestamp')}) AS INTEGER) AS order_purchase_year,
           CAST(CAST(i.revenue_total AS DECIMAL(18,2)) - coalesce(CAST(p.total_payment_value AS DECIMAL(18,2)), 0)
                AS DOUBLE) AS payment_reconciliation_delta,
           CASE WHEN lower(trim(o.order_status)) IN ('canceled', 'unavailable') THEN 0 ELSE 1 END
               AS is_revenue_recognised
    FROM orders_kept o
    JOIN items_per_order i ON i.order_id = o.order_id
    LEFT JOIN payments_per_order p ON p.order_id = o.order_id
    LEFT JOIN customer_geo g ON g.customer_id = o.customer_id
    WHERE i.revenue_total >= 0
),
rec AS (SELECT * FROM orders_revenue WHERE is_revenue_recognised = 1),
rev_months AS (
    SELECT order_purchase_month, count(DISTINCT order_id) AS total_orders,
           {_MONEY_SUM.format(c='revenue_total')} AS total_revenue,
           year(order_purchase_month) * 12 + month(order_purchase_month) AS mno
    FROM rec WHERE order_purchase_month IS NOT NULL GROUP BY order_purchase_month
),
revenue_monthly AS (
    SELECT a.order_purchase_month, a.total_orders, a.total_revenue, a.total_revenue / a.total_orders AS aov,
           CASE WHEN p1.total_revenue > 0 THEN (a.total_revenue - p1.total_revenue) / p1.total_revenue * 100 END
               AS revenue_mom_pct,
           CASE WHEN p12.total_revenue > 0 THEN (a.total_revenue - p12.total_revenue) / p12.total_revenue * 100 END
               AS revenue_yoy_pct,
           sum(a.total_revenue) OVER (ORDER BY a.mno ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_rolling_3m,
           sum(a.total_revenue) OVER (ORDER BY a.mno ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS revenue_rolling_6m
    FROM rev_months a
    LEFT JOIN rev_months p1 ON p1.mno = a.mno - 1
    LEFT JOIN rev_months p12 ON p12.mno = a.mno - 12
),
cat_months AS (
    SELECT r.order_purchase_month, i.product_category_en, count(DISTINCT i.order_id) AS total_orders,
           {_MONEY_SUM.format(c='i.item_total_revenue')} AS total_revenue
    FROM items i JOIN rec r ON r.order_id = i.order_id GROUP BY 1, 2
),
revenue_by_category_month AS (
    SELECT *, CASE WHEN sum(total_revenue) OVER (PARTITION BY order_purchase_month) > 0
                   THEN total_revenue / sum(total_revenue) OVER (PARTITION BY order_purchase_month) END
                   AS revenue_share_of_month,
           CAST(dense_rank() OVER (PARTITION BY order_purchase_month ORDER BY total_revenue DESC) AS INTEGER)
               AS category_rank_in_month
    FROM cat_months
),
state_months AS (
    SELECT order_purchase_month, customer_state, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS total_customers,
           {_MONEY_SUM.format(c='revenue_total')} AS total_revenue
    FROM rec WHERE customer_state IS NOT NULL GROUP BY 1, 2
),
revenue_by_state_month AS (
    SELECT order_purchase_month, customer_state, total_orders, total_customers, total_revenue,
           total_revenue / total_orders AS aov,
           CASE WHEN sum(total_revenue) OVER (PARTITION BY order_purchase_month) > 0
                THEN total_revenue / sum(total_revenue) OVER (PARTITION BY order_purchase_month) END
                AS revenue_share_of_month,
           CAST(dense_rank() OVER (PARTITION BY order_purchase_month ORDER BY total_revenue DESC) AS INTEGER)
               AS state_rank_in_month
    FROM state_months
),
type_months AS (
    SELECT order_purchase_month, primary_payment_type, count(DISTINCT order_id) AS total_orders,
           {_MONEY_SUM.format(c='revenue_total')} AS total_revenue, avg(installments_max) AS avg_installments
    FROM rec WHERE primary_payment_type IS NOT NULL GROUP BY 1, 2
),
revenue_by_payment_type_month AS (
    SELECT *, CASE WHEN sum(total_revenue) OVER (PARTITION BY order_purchase_month) > 0
                   THEN total_revenue / sum(total_revenue) OVER (PARTITION BY order_purchase_month) END
                   AS share_of_month_revenue
    FROM type_months
)"""

DELIVERY_CTE = BASE_CTE + f""",
delivery_orders AS (
    SELECT o.order_id, o.customer_id, lower(trim(o.order_status)) AS order_status,
           o.order_purchase_timestamp AS order_purchase_ts, o.order_approved_at AS order_approved_ts,
           o.order_delivered_carrier_date AS order_delivered_carrier_ts,
           o.order_delivered_customer_date AS order_delivered_customer_ts,
           o.order_estimated_delivery_date AS order_estimated_delivery_ts,
           g.customer_unique_id, g.customer_zip_code_prefix, g.customer_city_std, g.customer_state,
           g.customer_lat, g.customer_lng,
           CASE WHEN lower(trim(o.order_status)) = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
           CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS has_actual_delivery_ts,
           CASE WHEN o.order_estimated_delivery_date IS NOT NULL THEN 1 ELSE 0 END AS has_estimated_delivery_ts,
           CASE WHEN lower(trim(o.order_status)) = 'delivered'
                THEN CAST(date_diff('day', {_UTC_DATE.format(c='o.order_estimated_delivery_date')},
                                    {_UTC_DATE.format(c='o.order_delivered_customer_date')}) AS INTEGER) END
               AS delivery_delta_days,
           CAST(date_diff('day', {_UTC_DATE.format(c='o.order_purchase_timestamp')},
                          {_UTC_DATE.format(c='o.order_delivered_customer_date')}) AS INTEGER) AS purchase_to_delivery_days,
           CAST(date_diff('day', {_UTC_DATE.format(c='o.order_delivered_carrier_date')},
                          {_UTC_DATE.format(c='o.order_delivered_customer_date')}) AS INTEGER) AS carrier_to_customer_days,
           CAST(date_diff('day', {_UTC_DATE.format(c='o.order_purchase_timestamp')},
                          {_UTC_DATE.format(c='o.order_estimated_delivery_date')}) AS INTEGER) AS estimated_lead_time_days,
           {_UTC_DATE.format(c='o.order_purchase_timestamp')} AS order_purchase_date,
           CAST(date_trunc('month', {_UTC_DATE.format(c='o.order_purchase_timestamp')}) AS DATE) AS order_purchase_month
    FROM orders_kept o LEFT JOIN customer_geo g ON g.customer_id = o.customer_id
),
delivery AS (
    SELECT order_id, customer_id, order_status, order_purchase_ts, order_approved_ts, order_delivered_carrier_ts,
           order_delivered_customer_ts, order_estimated_delivery_ts, customer_unique_id, customer_zip_code_prefix,
           customer_city_std, customer_state, customer_lat, customer_lng, is_delivered, has_actual_delivery_ts,
           has_estimated_delivery_ts, delivery_delta_days, purchase_to_delivery_days, carrier_to_customer_days,
           estimated_lead_time_days,
           CASE WHEN delivery_delta_days > 0 THEN 1 WHEN delivery_delta_days IS NOT NULL THEN 0 END AS is_late,
           CASE WHEN order_status <> 'delivered' THEN 'not_delivered'
                WHEN order_delivered_customer_ts IS NULL THEN 'delivery_timestamp_missing'
                WHEN order_estimated_delivery_ts IS NULL THEN 'estimated_timestamp_missing'
                WHEN delivery_delta_days < 0 THEN 'early'
                WHEN delivery_delta_days = 0 THEN 'on_time'
                WHEN delivery_delta_days <= 3 THEN 'late_1_3_days'
                WHEN delivery_delta_days <= 7 THEN 'late_4_7_days'
                WHEN delivery_delta_days > 7 THEN 'late_8_plus_days' END AS delivery_status_bucket,
           order_purchase_date, order_purchase_month
    FROM delivery_orders
),
seller_rollup AS (
    SELECT l.order_id, l.seller_id, count(*) AS item_count, count(DISTINCT l.product_id) AS distinct_product_count,
           {_MONEY_SUM.format(c='l.price')} AS order_seller_item_value,
           {_MONEY_SUM.format(c='l.freight_value')} AS order_seller_freight_value,
           max(l.shipping_limit_date) AS max_shipping_limit_ts
    FROM lines_kept l WHERE l.seller_id IS NOT NULL GROUP BY 1, 2
),
order_seller_rollup AS (
    SELECT r.*, s.seller_zip_code_prefix, s.seller_city_std, s.seller_state, s.seller_lat, s.seller_lng
    FROM seller_rollup r LEFT JOIN seller_geo s ON s.seller_id = r.seller_id
),
delivery_order_seller AS (
    SELECT r.*, d.customer_id, d.order_status, d.order_purchase_ts, d.order_approved_ts,
           d.order_delivered_carrier_ts, d.order_delivered_customer_ts, d.order_estimated_delivery_ts,
           d.customer_unique_id, d.customer_zip_code_prefix, d.customer_city_std, d.customer_state,
           d.customer_lat, d.customer_lng, d.is_delivered, d.has_actual_delivery_ts, d.has_estimated_delivery_ts,
           d.delivery_delta_days, d.purchase_to_delivery_days, d.carrier_to_customer_days,
           d.estimated_lead_time_days, d.is_late, d.delivery_status_bucket, d.order_purchase_date,
           d.order_purchase_month
    FROM order_seller_rollup r JOIN delivery d ON d.order_id = r.order_id
)"""

SEGMENT_CTE = BASE_CTE + f""",
order_totals AS (
    SELECT order_id, CAST(sum(CAST(price + freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_price
    FROM lines_kept GROUP BY order_id
),
delivered AS (SELECT * FROM orders_kept WHERE lower(order_status) = 'delivered'),
anchor AS (SELECT max(order_purchase_timestamp) AS anchor_date FROM delivered),
trailing_rows AS (
    SELECT d.order_id, d.customer_id, d.order_status, d.order_purchase_timestamp, d.order_approved_at,
           d.order_delivered_carrier_date, d.order_delivered_customer_date, d.order_estimated_delivery_date,
           a.anchor_date, t.total_price, b.customer_unique_id
    FROM delivered d CROSS JOIN anchor a
    LEFT JOIN order_totals t ON t.order_id = d.order_id
    LEFT JOIN buyers_kept b ON b.customer_id = d.customer_id
    WHERE d.order_purchase_timestamp >= CAST(CAST({_UTC_DATE.format(c='a.anchor_date')} - INTERVAL 12 MONTH AS DATE)
                                             AS TIMESTAMP) AT TIME ZONE 'UTC'
),
spend AS (
    SELECT customer_unique_id, CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS total_price_unique_cust
    FROM trailing_rows GROUP BY customer_unique_id
),
spend_n AS (SELECT count(*) AS n FROM spend),
value_seg AS (
    SELECT s.customer_unique_id, s.total_price_unique_cust,
           CASE WHEN n.n = 1 THEN 0.0 ELSE
               (SELECT count(*) FROM spend o WHERE
                    (s.total_price_unique_cust IS NOT NULL AND o.total_price_unique_cust IS NULL)
                    OR o.total_price_unique_cust < s.total_price_unique_cust) * 1.0 / (n.n - 1) END AS spend_percentile
    FROM spend s CROSS JOIN spend_n n
),
customer_value_percentile AS (
    SELECT customer_unique_id, total_price_unique_cust, spend_percentile, spend_percentile * 100 AS spend_percentile_100,
           CASE WHEN spend_percentile >= 0.85 THEN 'High' WHEN spend_percentile >= 0.40 THEN 'Medium' ELSE 'Low' END
               AS value_segment
    FROM value_seg
),
customer_order_volume AS (
    SELECT customer_unique_id, count(*) AS order_volume,
           CASE WHEN count(*) >= 7 THEN 'High' WHEN count(*) >= 2 THEN 'Medium' ELSE 'Low' END AS volume_segment
    FROM trailing_rows WHERE customer_unique_id IS NOT NULL GROUP BY 1
)"""

PAYMENTS_CLEAN_SQL = f"WITH {BASE_CTE} SELECT * FROM payments_clean"
PAYMENTS_PER_ORDER_SQL = f"WITH {BASE_CTE} SELECT * FROM payments_per_order"
PRODUCT_CATALOG_SQL = f"WITH {BASE_CTE} SELECT * FROM catalog"
ORDER_ITEMS_REVENUE_SQL = f"WITH {BASE_CTE} SELECT * FROM items"
ITEMS_PER_ORDER_SQL = f"WITH {BASE_CTE} SELECT * FROM items_per_order"
ORDERS_REVENUE_SQL = f"WITH {BASE_CTE} SELECT * FROM orders_revenue"
REVENUE_MONTHLY_SQL = f"WITH {BASE_CTE} SELECT * FROM revenue_monthly"
REVENUE_BY_CATEGORY_MONTH_SQL = f"WITH {BASE_CTE} SELECT * FROM revenue_by_category_month"
REVENUE_BY_STATE_MONTH_SQL = f"WITH {BASE_CTE} SELECT * FROM revenue_by_state_month"
REVENUE_BY_PAYMENT_TYPE_MONTH_SQL = f"WITH {BASE_CTE} SELECT * FROM revenue_by_payment_type_month"
GEO_ZIP_CENTROIDS_SQL = f"WITH {BASE_CTE} SELECT zip_code_prefix, geo_state, avg_lat, avg_lng, geo_city FROM centroids"
CUSTOMER_GEO_SQL = f"WITH {BASE_CTE} SELECT * FROM customer_geo"
SELLER_GEO_SQL = f"WITH {BASE_CTE} SELECT * FROM seller_geo"

REVENUE_EXEC_SUMMARY_SQL = f"""WITH {BASE_CTE},
latest AS (SELECT max(order_purchase_date) AS a FROM rec),
totals AS (
    SELECT count(DISTINCT order_id) AS total_orders, {_MONEY_SUM.format(c='revenue_total')} AS total_revenue,
           coalesce(CAST(sum(CASE WHEN order_purchase_date > a - 365 THEN CAST(revenue_total AS DECIMAL(18,2)) END)
                         AS DOUBLE), 0) AS last_12m_revenue,
           coalesce(CAST(sum(CASE WHEN order_purchase_date > a - 730 AND order_purchase_date <= a - 365
                                  THEN CAST(revenue_total AS DECIMAL(18,2)) END) AS DOUBLE), 0) AS prior_12m_revenue
    FROM rec CROSS JOIN latest
),
top_cat AS (SELECT product_category_en AS v FROM revenue_by_category_month GROUP BY 1
            ORDER BY sum(total_revenue) DESC, 1 LIMIT 1),
top_state AS (SELECT customer_state AS v FROM revenue_by_state_month GROUP BY 1
              ORDER BY sum(total_revenue) DESC, 1 LIMIT 1),
top_type AS (SELECT primary_payment_type AS v FROM revenue_by_payment_type_month GROUP BY 1
             ORDER BY sum(total_revenue) DESC, 1 LIMIT 1)
SELECT total_orders, total_revenue, last_12m_revenue, prior_12m_revenue,
       CASE WHEN total_orders > 0 THEN total_revenue / total_orders END AS aov,
       CASE WHEN prior_12m_revenue > 0 THEN (last_12m_revenue - prior_12m_revenue) / prior_12m_revenue * 100 END
           AS yoy_growth_pct,
       (SELECT v FROM top_cat) AS top_category, (SELECT v FROM top_state) AS top_customer_state,
       (SELECT v FROM top_type) AS top_payment_type
FROM totals"""

DELIVERY_ORDERS_SQL = f"WITH {DELIVERY_CTE} SELECT * FROM delivery"
ORDER_SELLER_ROLLUP_SQL = f"WITH {DELIVERY_CTE} SELECT * FROM order_seller_rollup"
DELIVERY_ORDER_SELLER_SQL = f"WITH {DELIVERY_CTE} SELECT * FROM delivery_order_seller"

_CORE = """count(DISTINCT order_id) AS {orders}, avg(delivery_delta_days) AS avg_delivery_delta_days,
           CAST(quantile_disc(delivery_delta_days, 0.5) AS INTEGER) AS median_delivery_delta_days,
           avg(CASE WHEN delivery_delta_days > 0 THEN 1.0 ELSE 0.0 END) AS late_delivery_rate,
           avg(CASE WHEN delivery_delta_days > 7 THEN 1.0 ELSE 0.0 END) AS severe_delay_rate"""
_LEAD = """avg(purchase_to_delivery_days) AS avg_purchase_to_delivery_days,
           avg(carrier_to_customer_days) AS avg_carrier_to_customer_days,
           avg(estimated_lead_time_days) AS avg_estimated_lead_time_days,
           avg(CASE WHEN delivery_delta_days <= 0 THEN 1.0 ELSE 0.0 END) AS on_time_or_early_rate,
           avg(CASE WHEN delivery_delta_days < 0 THEN 1.0 ELSE 0.0 END) AS early_delivery_rate"""

DELIVERY_STATE_MONTH_SQL = f"""WITH {DELIVERY_CTE},
g AS (
    SELECT order_purchase_month, customer_state, {_CORE.format(orders='total_delivered_orders')}, {_LEAD}
    FROM delivery WHERE delivery_delta_days IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY order_purchase_month ORDER BY avg_delivery_delta_days DESC) AS INTEGER)
    AS state_delay_rank_in_month FROM g"""

DELIVERY_SELLER_STATE_MONTH_SQL = f"""WITH {DELIVERY_CTE},
g AS (
    SELECT order_purchase_month, seller_state, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT seller_id) AS active_sellers, avg(delivery_delta_days) AS avg_delivery_delta_days,
           CAST(quantile_disc(delivery_delta_days, 0.5) AS INTEGER) AS median_delivery_delta_days,
           avg(CASE WHEN delivery_delta_days > 0 THEN 1.0 ELSE 0.0 END) AS late_delivery_rate,
           avg(CASE WHEN delivery_delta_days > 7 THEN 1.0 ELSE 0.0 END) AS severe_delay_rate,
           avg(order_seller_item_value) AS avg_order_seller_item_value,
           avg(order_seller_freight_value) AS avg_order_seller_freight_value
    FROM delivery_order_seller WHERE delivery_delta_days IS NOT NULL AND seller_state IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY order_purchase_month ORDER BY avg_delivery_delta_days DESC) AS INTEGER)
    AS seller_state_delay_rank_in_month FROM g"""

DELIVERY_CORRIDOR_MONTH_SQL = f"""WITH {DELIVERY_CTE},
g AS (
    SELECT order_purchase_month, seller_state, customer_state, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT seller_id) AS active_sellers, avg(delivery_delta_days) AS avg_delivery_delta_days,
           CAST(quantile_disc(delivery_delta_days, 0.5) AS INTEGER) AS median_delivery_delta_days,
           avg(CASE WHEN delivery_delta_days > 0 THEN 1.0 ELSE 0.0 END) AS late_delivery_rate,
           avg(CASE WHEN delivery_delta_days > 7 THEN 1.0 ELSE 0.0 END) AS severe_delay_rate,
           avg(purchase_to_delivery_days) AS avg_purchase_to_delivery_days,
           avg(order_seller_freight_value) AS avg_freight_value
    FROM delivery_order_seller
    WHERE delivery_delta_days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY order_purchase_month ORDER BY avg_delivery_delta_days DESC) AS INTEGER)
    AS corridor_delay_rank_in_month FROM g"""

DELIVERY_HOTSPOTS_SQL = f"""WITH {DELIVERY_CTE},
g AS (
    SELECT customer_state, {_CORE.format(orders='total_delivered_orders')}
    FROM delivery WHERE delivery_delta_days IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1
)
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_delivery_delta_days DESC) AS INTEGER) AS hotspot_rank FROM g"""

DELIVERY_EXEC_SUMMARY_SQL = f"""WITH {DELIVERY_CTE}
SELECT {_CORE.format(orders='total_delivered_orders')}, {_LEAD}
FROM delivery WHERE delivery_delta_days IS NOT NULL"""

ORDER_TOTALS_SQL = f"WITH {SEGMENT_CTE} SELECT * FROM order_totals"
TRAILING_12M_ORDERS_SQL = f"WITH {SEGMENT_CTE} SELECT * FROM trailing_rows"
CUSTOMER_VALUE_PERCENTILE_SQL = f"WITH {SEGMENT_CTE} SELECT * FROM customer_value_percentile"
CUSTOMER_ORDER_VOLUME_SQL = f"WITH {SEGMENT_CTE} SELECT * FROM customer_order_volume"

CUSTOMER_SEGMENTATION_SQL = f"""WITH {SEGMENT_CTE}
SELECT v.customer_unique_id, v.total_price_unique_cust, v.spend_percentile, v.spend_percentile_100,
       v.value_segment, q.order_volume, q.volume_segment,
       CASE WHEN v.value_segment = 'High' THEN 'VIP'
            WHEN (v.value_segment = 'Medium' AND q.volume_segment = 'Medium') OR q.volume_segment = 'High'
                THEN 'Core Customer'
            ELSE 'Casual Buyer' END AS customer_persona
FROM customer_value_percentile v JOIN customer_order_volume q ON q.customer_unique_id = v.customer_unique_id"""

REPEAT_CUSTOMERS_SQL = f"""WITH {SEGMENT_CTE},
ids AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids FROM buyers
        WHERE customer_unique_id IS NOT NULL GROUP BY 1),
t AS (SELECT customer_unique_id, count(*) AS n FROM trailing_rows WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT ids.customer_unique_id, ids.customer_ids, coalesce(t.n, 0) AS trailing_orders
FROM ids LEFT JOIN t ON t.customer_unique_id = ids.customer_unique_id"""

SEGMENT_SIZES_SQL = f"""WITH {SEGMENT_CTE}
SELECT volume_segment, count(*) AS customers, (SELECT count(*) FROM customer_order_volume) AS active_customers,
       count(*) * 1.0 / (SELECT count(*) FROM customer_order_volume) AS share
FROM customer_order_volume GROUP BY 1"""

PERCENTILE_BAND_SQL = f"""WITH {SEGMENT_CTE}
SELECT customer_unique_id, total_price_unique_cust, spend_percentile, value_segment
FROM customer_value_percentile WHERE spend_percentile BETWEEN 0.40 AND 0.85"""

TOP_SPENDERS_SQL = f"""WITH {SEGMENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY spend_percentile DESC, customer_unique_id) AS INTEGER) AS position,
       customer_unique_id, total_price_unique_cust, spend_percentile
FROM customer_value_percentile
WHERE customer_unique_id IS NOT NULL AND spend_percentile IS NOT NULL
ORDER BY spend_percentile DESC, customer_unique_id LIMIT 10"""

CUSTOMER_DRILLDOWN_SQL = f"""WITH person AS (
    SELECT customer_unique_id FROM buyers WHERE customer_unique_id IS NOT NULL GROUP BY 1
    ORDER BY count(DISTINCT customer_id) DESC, customer_unique_id LIMIT 1
),
own AS (
    SELECT DISTINCT o.order_id, o.order_status, o.order_purchase_timestamp FROM shop_orders o
    WHERE o.order_id IS NOT NULL AND o.customer_id IN
          (SELECT b.customer_id FROM buyers b JOIN person p ON p.customer_unique_id = b.customer_unique_id)
),
l AS (SELECT order_id, count(*) AS n_lines, {_MONEY_SUM.format(c='price')} AS p,
             {_MONEY_SUM.format(c='freight_value')} AS f FROM order_lines GROUP BY 1),
pay AS (SELECT order_id, count(*) AS n_payments, {_MONEY_SUM.format(c='payment_value')} AS payments_value
        FROM order_payments GROUP BY 1)
SELECT own.order_id, own.order_status, own.order_purchase_timestamp, coalesce(l.n_lines, 0) AS n_lines,
       CASE WHEN l.p IS NULL AND l.f IS NULL THEN NULL ELSE coalesce(l.p, 0) + coalesce(l.f, 0) END AS items_value,
       coalesce(pay.n_payments, 0) AS n_payments, pay.payments_value
FROM own LEFT JOIN l ON l.order_id = own.order_id LEFT JOIN pay ON pay.order_id = own.order_id"""

PAYMENT_MIX_SQL = f"""WITH {BASE_CTE}
SELECT primary_payment_type, count(*) AS orders, round({_MONEY_SUM.format(c='total_payment_value')}, 2) AS total_value
FROM payments_per_order GROUP BY 1"""

RECONCILIATION_REPORT_SQL = f"""WITH {BASE_CTE}
SELECT count(*) AS orders, CAST(sum(is_revenue_recognised) AS BIGINT) AS recognised_orders,
       round({_MONEY_SUM.format(c='revenue_total')}, 2) AS revenue_total,
       round({_MONEY_SUM.format(c='total_payment_value')}, 2) AS payments_total,
       round(avg(abs(payment_reconciliation_delta)), 2) AS avg_abs_recon_delta,
       round(avg(CASE WHEN abs(payment_reconciliation_delta) / greatest(revenue_total, 1) < 0.05 THEN 100.0 ELSE 0.0 END),
             2) AS pct_reconciled_within_5pct
FROM orders_revenue"""

CATEGORY_COVERAGE_SQL = f"""WITH {BASE_CTE}
SELECT count(*) FILTER (WHERE product_category_en = 'unknown') AS unknown_items, count(*) AS total_items,
       round(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE product_category_en = 'unknown') * 100.0 / count(*) END,
             2) AS unknown_pct
FROM items"""

REVENUE_TREND_REPORT_SQL = f"""WITH {BASE_CTE}
SELECT order_purchase_month, total_orders, round(total_revenue, 2) AS total_revenue, round(aov, 2) AS aov,
       round(revenue_mom_pct, 2) AS mom_pct, round(revenue_yoy_pct, 2) AS yoy_pct,
       round(revenue_rolling_3m, 2) AS rolling_3m, round(revenue_rolling_6m, 2) AS rolling_6m
FROM revenue_monthly"""

TOP_GROWTH_MONTHS_SQL = f"""WITH {BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY revenue_mom_pct DESC, order_purchase_month) AS INTEGER) AS position,
       order_purchase_month, round(total_revenue, 2) AS total_revenue, round(revenue_mom_pct, 2) AS mom_pct
FROM revenue_monthly WHERE revenue_mom_pct IS NOT NULL
ORDER BY revenue_mom_pct DESC, order_purchase_month LIMIT 10"""

TOP_CATEGORIES_SQL = f"""WITH {BASE_CTE},
t AS (SELECT product_category_en, {_MONEY_SUM.format(c='total_revenue')} AS total_revenue,
             CAST(sum(total_orders) AS BIGINT) AS total_orders
      FROM revenue_by_category_month GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category_en) AS INTEGER) AS position,
       product_category_en, round(total_revenue, 2) AS total_revenue, total_orders
FROM t ORDER BY total_revenue DESC, product_category_en LIMIT 10"""

CATEGORY_RANK_MOVEMENT_SQL = f"""WITH {BASE_CTE}
SELECT order_purchase_month, product_category_en, category_rank_in_month,
       round(revenue_share_of_month * 100, 2) AS share_pct
FROM revenue_by_category_month WHERE category_rank_in_month <= 5"""

STATE_REVENUE_TOTALS_SQL = f"""WITH {BASE_CTE}
SELECT customer_state, round({_MONEY_SUM.format(c='total_revenue')}, 2) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, round(avg(aov), 2) AS avg_aov
FROM revenue_by_state_month GROUP BY 1"""

PAYMENT_TYPE_TOTALS_SQL = f"""WITH {BASE_CTE}
SELECT primary_payment_type, round({_MONEY_SUM.format(c='total_revenue')}, 2) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders, round(avg(avg_installments), 2) AS avg_installments,
       round(avg(share_of_month_revenue * 100), 2) AS avg_share_of_month_pct
FROM revenue_by_payment_type_month GROUP BY 1"""

INVARIANT_SUITE_SQL = f"""WITH {BASE_CTE},
checks AS (
    SELECT 'no_negative_payments' AS check_name,
           CAST((SELECT count(*) FROM payments_clean WHERE payment_value < 0) AS DOUBLE) AS observed, '==' AS op, 0.0 AS expected
    UNION ALL SELECT 'payments_rollup_order_grain',
           CAST((SELECT count(*) - count(DISTINCT order_id) FROM payments_per_order) AS DOUBLE), '==', 0.0
    UNION ALL SELECT 'no_ghost_orders_in_fact',
           CAST((SELECT count(*) FROM orders_revenue r WHERE r.order_id NOT IN
                 (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS DOUBLE), '==', 0.0
    UNION ALL SELECT 'unknown_rate_under_5pct',
           (SELECT round(count(*) FILTER (WHERE product_category_en = 'unknown') * 100.0 / count(*), 2) FROM items),
           '<', 5.0
    UNION ALL SELECT 'category_share_sums_to_one',
           CAST((SELECT count(*) FROM (SELECT sum(revenue_share_of_month) s FROM revenue_by_category_month GROUP BY order_purchase_month)
                 WHERE s IS NOT NULL AND round(s, 2) <> 1) AS DOUBLE), '==', 0.0
    UNION ALL SELECT 'state_share_sums_to_one',
           CAST((SELECT count(*) FROM (SELECT sum(revenue_share_of_month) s FROM revenue_by_state_month GROUP BY order_purchase_month)
                 WHERE s IS NOT NULL AND round(s, 2) <> 1) AS DOUBLE), '==', 0.0
    UNION ALL SELECT 'payment_type_share_sums_to_one',
           CAST((SELECT count(*) FROM (SELECT sum(share_of_month_revenue) s FROM revenue_by_payment_type_month GROUP BY order_purchase_month)
                 WHERE s IS NOT NULL AND round(s, 2) <> 1) AS DOUBLE), '==', 0.0
    UNION ALL SELECT 'exec_summary_single_row', 1.0, '==', 1.0
)
SELECT check_name, observed, op, expected,
       CASE WHEN (op = '==' AND observed = expected) OR (op = '<' AND observed < expected) THEN 'PASS' ELSE 'FAIL' END
           AS status
FROM checks"""

COMMERCE_BRONZE_INGEST_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE order_id IS NOT NULL) AS rows_kept FROM shop_orders
UNION ALL SELECT 'buyers', count(*), count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_zip_code_prefix > 0) FROM buyers
UNION ALL SELECT 'merchants', count(*), count(*) FILTER (WHERE seller_id IS NOT NULL) FROM merchants
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NOT NULL) FROM products
UNION ALL SELECT 'category_names', count(*), count(*) FROM category_names
UNION ALL SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IS NOT NULL) FROM order_lines
UNION ALL SELECT 'order_payments', count(*), count(*) FILTER (WHERE order_id IS NOT NULL) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), count(*) FILTER (WHERE review_id IS NOT NULL) FROM order_reviews
UNION ALL SELECT 'zip_geo', count(*), count(*) FROM zip_geo"""

ORDERS_UPSERT_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM shop_orders WHERE order_id IS NOT NULL"""

ORACLES = {
    "geo_zip_centroids": GEO_ZIP_CENTROIDS_SQL,
    "customer_geo": CUSTOMER_GEO_SQL,
    "seller_geo": SELLER_GEO_SQL,
    "delivery_orders": DELIVERY_ORDERS_SQL,
    "order_seller_rollup": ORDER_SELLER_ROLLUP_SQL,
    "delivery_order_seller": DELIVERY_ORDER_SELLER_SQL,
    "delivery_state_month": DELIVERY_STATE_MONTH_SQL,
    "delivery_seller_state_month": DELIVERY_SELLER_STATE_MONTH_SQL,
    "delivery_corridor_month": DELIVERY_CORRIDOR_MONTH_SQL,
    "delivery_hotspots": DELIVERY_HOTSPOTS_SQL,
    "delivery_exec_summary": DELIVERY_EXEC_SUMMARY_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "trailing_12m_orders": TRAILING_12M_ORDERS_SQL,
    "customer_value_percentile": CUSTOMER_VALUE_PERCENTILE_SQL,
    "customer_order_volume": CUSTOMER_ORDER_VOLUME_SQL,
    "customer_segmentation": CUSTOMER_SEGMENTATION_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "segment_sizes": SEGMENT_SIZES_SQL,
    "percentile_band": PERCENTILE_BAND_SQL,
    "top_spenders": TOP_SPENDERS_SQL,
    "customer_drilldown": CUSTOMER_DRILLDOWN_SQL,
    "commerce_bronze_ingest": COMMERCE_BRONZE_INGEST_SQL,
    "orders_upsert": ORDERS_UPSERT_SQL,
    "payments_stream_rollup": PAYMENTS_PER_ORDER_SQL,
}

REVIEW_DELAY_IMPACT_SQL = f"""WITH {DELIVERY_CTE},
order_buckets AS (SELECT DISTINCT order_id, order_purchase_month, delivery_status_bucket FROM delivery),
review_rows AS (
    SELECT DISTINCT ON (r.order_id, r.review_id) r.*, b.order_purchase_month, b.delivery_status_bucket
    FROM order_reviews r JOIN order_buckets b ON b.order_id = r.order_id
    WHERE r.order_id IS NOT NULL AND r.review_id IS NOT NULL
)
SELECT order_purchase_month, delivery_status_bucket, count(DISTINCT order_id) AS reviewed_orders,
       count(*) AS reviews, avg(review_score) AS avg_review_score,
       avg(CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_rate,
       avg(CASE WHEN review_comment_message IS NOT NULL AND length(trim(review_comment_message)) > 0
                THEN 1.0 ELSE 0.0 END) AS comment_rate
FROM review_rows GROUP BY 1, 2"""

SELLER_DELIVERY_SCORECARD_SQL = f"""WITH shop_orders AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
order_lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines), {DELIVERY_CTE},
s AS (
    SELECT order_purchase_month, seller_id, max(seller_state) AS seller_state,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE order_delivered_carrier_ts IS NOT NULL AND max_shipping_limit_ts IS NOT NULL)
               AS handovers_checked,
           avg(CASE WHEN order_delivered_carrier_ts IS NULL OR max_shipping_limit_ts IS NULL THEN NULL
                    WHEN order_delivered_carrier_ts > max_shipping_limit_ts THEN 1.0 ELSE 0.0 END) AS late_handover_rate,
           count(delivery_delta_days) AS delivered_orders,
           avg(CASE WHEN delivery_delta_days IS NULL THEN NULL WHEN delivery_delta_days > 0 THEN 1.0 ELSE 0.0 END)
               AS late_delivery_rate,
           avg(delivery_delta_days) AS avg_delivery_delta_days,
           sum(coalesce(order_seller_freight_value, 0)) AS f,
           sum(coalesce(order_seller_item_value, 0) + coalesce(order_seller_freight_value, 0)) AS g
    FROM delivery_order_seller WHERE order_purchase_month IS NOT NULL GROUP BY 1, 2
)
SELECT order_purchase_month, seller_id, seller_state, total_orders, handovers_checked, late_handover_rate,
       delivered_orders, late_delivery_rate, avg_delivery_delta_days,
       CASE WHEN g > 0 THEN f / g END AS freight_share,
       CAST(dense_rank() OVER (PARTITION BY order_purchase_month, seller_state
                               ORDER BY late_handover_rate DESC NULLS LAST) AS INTEGER) AS late_handover_rank_in_state
FROM s"""

ORACLES["review_delay_impact"] = REVIEW_DELAY_IMPACT_SQL
ORACLES["seller_delivery_scorecard"] = SELLER_DELIVERY_SCORECARD_SQL

REVIEW_COMPLAINT_WORDS_SQL = f"""WITH {DELIVERY_CTE},
order_buckets AS (SELECT DISTINCT order_id, delivery_status_bucket FROM delivery),
low AS (
    SELECT DISTINCT ON (r.order_id, r.review_id) r.order_id, r.review_id, r.review_score,
           r.review_comment_message, b.delivery_status_bucket
    FROM order_reviews r JOIN order_buckets b ON b.order_id = r.order_id
    WHERE r.order_id IS NOT NULL AND r.review_id IS NOT NULL
),
words AS (
    SELECT order_id, review_id, delivery_status_bucket,
           unnest(regexp_split_to_array(lower(review_comment_message), '[^\\p{{L}}\\p{{N}}]+')) AS word
    FROM low WHERE review_score <= 2 AND review_comment_message IS NOT NULL
),
per_review AS (
    SELECT order_id, review_id, delivery_status_bucket, word, count(*) AS n
    FROM words WHERE length(word) >= 3 GROUP BY ALL
),
totals AS (
    SELECT delivery_status_bucket, word, sum(n) AS mentions, count(*) AS reviews_mentioning
    FROM per_review GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY delivery_status_bucket ORDER BY mentions DESC, word) AS INTEGER)
        AS word_rank
    FROM totals
)
SELECT delivery_status_bucket, word_rank, word, CAST(mentions AS BIGINT) AS mentions, reviews_mentioning
FROM ranked WHERE word_rank <= 20"""

ORACLES["review_complaint_words"] = REVIEW_COMPLAINT_WORDS_SQL
