"""DuckDB SQL stating what the customer and seller queries return, over the raw
tables registered as views under their own names."""

from strata.plans.commerce.commerce_sql import _MONEY_SUM, _UTC_DATE, BASE_CTE, SEGMENT_CTE, CUSTOMER_SEGMENTATION_SQL

ORDERS_WITHOUT_STATE_SQL = f"WITH {BASE_CTE} SELECT * FROM orders_revenue WHERE customer_state IS NULL"

CATEGORY_AFFINITY_SQL = f"""WITH {BASE_CTE},
bought AS (
    SELECT DISTINCT r.customer_unique_id AS person, i.product_category_en AS category
    FROM items i JOIN rec r ON r.order_id = i.order_id
    WHERE r.customer_unique_id IS NOT NULL AND i.product_category_en <> 'unknown'
),
sizes AS (SELECT category, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS both_n
    FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, a.n AS customers_a, b.n AS customers_b, both_n AS customers_both,
       both_n * (SELECT count(DISTINCT person) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.category = category_a JOIN sizes b ON b.category = category_b"""

CUSTOMER_COHORT_VALUE_SQL = f"""WITH {BASE_CTE},
bought AS (
    SELECT DISTINCT order_id, customer_unique_id AS person, order_purchase_month AS m, revenue_total
    FROM rec WHERE customer_unique_id IS NOT NULL
),
firsts AS (SELECT person, min(m) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, m) AS k, count(DISTINCT b.person) AS n,
           sum(CAST(revenue_total AS DECIMAL(18,2))) AS revenue
    FROM bought b JOIN firsts f ON f.person = b.person GROUP BY 1, 2
),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM bought)) + 1)) AS k
    FROM sizes
)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS months_since_first, cohort_size, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / cohort_size AS retention_rate, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.k) AS DOUBLE) / cohort_size
           AS cumulative_revenue_per_customer
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.k = g.k"""

CUSTOMER_PROFILE_SQL = f"""WITH {SEGMENT_CTE},
owned AS (
    SELECT DISTINCT o.order_id, o.order_purchase_timestamp AS t, g.customer_unique_id AS person, g.customer_state
    FROM orders_kept o JOIN customer_geo g ON g.customer_id = o.customer_id
    WHERE coalesce(lower(trim(o.order_status)), '') NOT IN ('canceled', 'unavailable')
),
states AS (
    SELECT person, customer_state FROM owned
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY t DESC, customer_state ASC NULLS LAST) = 1
),
types AS (
    SELECT person, payment_type, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid, max((t, payment_sequential)) AS used
    FROM payments_clean p JOIN owned o ON o.order_id = p.order_id GROUP BY 1, 2
),
preferred AS (
    SELECT person, payment_type FROM types
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY paid DESC, used DESC, payment_type) = 1
),
personas AS ({CUSTOMER_SEGMENTATION_SQL})
SELECT o.person AS customer_unique_id, coalesce(any_value(s.customer_persona), 'Inactive/Historical') AS customer_persona,
       any_value(st.customer_state) AS customer_state, count(*) AS total_orders,
       {_MONEY_SUM.format(c='tot.total_price')} AS lifetime_value,
       min({_UTC_DATE.format(c='o.t')}) AS first_purchase_date, max({_UTC_DATE.format(c='o.t')}) AS last_purchase_date,
       any_value(p.payment_type) AS preferred_payment_type
FROM owned o LEFT JOIN order_totals tot ON tot.order_id = o.order_id
LEFT JOIN states st ON st.person = o.person LEFT JOIN preferred p ON p.person = o.person
LEFT JOIN personas s ON s.customer_unique_id = o.person GROUP BY o.person"""

SELLER_CHURN_SQL = f"""WITH bought AS (
    SELECT DISTINCT order_id, CAST(date_trunc('month', {_UTC_DATE.format(c='order_purchase_timestamp')}) AS DATE) AS m,
           CASE WHEN lower(trim(order_status)) = 'delivered'
                THEN date_diff('day', {_UTC_DATE.format(c='order_estimated_delivery_date')},
                               {_UTC_DATE.format(c='order_delivered_customer_date')}) END AS delay
    FROM shop_orders
),
shipped AS (
    SELECT l.order_id, l.seller_id, any_value(b.m) AS m, any_value(b.delay) AS delay, max(l.shipping_limit_date) AS due,
           max(h.handed_over_at) AS handed
    FROM order_lines l JOIN bought b ON b.order_id = l.order_id
    LEFT JOIN seller_handovers h ON h.order_id = l.order_id AND h.seller_id = l.seller_id
    WHERE l.seller_id IS NOT NULL GROUP BY 1, 2
),
active AS (SELECT DISTINCT seller_id, m FROM shipped)
SELECT a.seller_id, a.m AS active_month,
       NOT EXISTS (SELECT 1 FROM active b WHERE b.seller_id = a.seller_id AND b.m > a.m AND b.m <= a.m + INTERVAL 3 MONTH) AS churned,
       count(DISTINCT s.order_id) AS orders_3m,
       avg(CASE WHEN s.handed IS NOT NULL THEN CAST(s.handed > s.due AS INTEGER) END) AS late_handover_rate,
       avg(CASE WHEN s.delay IS NOT NULL THEN CAST(s.delay > 0 AS INTEGER) END) AS late_delivery_rate
FROM active a JOIN shipped s ON s.seller_id = a.seller_id AND s.m <= a.m AND s.m >= a.m - INTERVAL 2 MONTH
WHERE a.m + INTERVAL 3 MONTH <= (SELECT max(m) FROM bought) GROUP BY 1, 2"""

ORACLES = {
    "category_affinity": CATEGORY_AFFINITY_SQL,
    "customer_cohort_value": CUSTOMER_COHORT_VALUE_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "seller_churn": SELLER_CHURN_SQL,
}
