"""DuckDB SQL stating what the sourcing query returns, over the raw tables
registered as views under their own names."""

from strata.plans.commerce.commerce_sql import DELIVERY_CTE

SOURCING_DISTANCE_SQL = f"""WITH {DELIVERY_CTE},
places AS (
    SELECT seller_id, seller_lat AS lat, seller_lng AS lng FROM seller_geo
    WHERE NOT isnan(seller_lat) AND NOT isnan(seller_lng)
),
offers AS (SELECT DISTINCT product_id, lat, lng FROM lines_kept JOIN places USING (seller_id) WHERE product_id IS NOT NULL),
homes AS (
    SELECT DISTINCT order_id, customer_state, customer_lat, customer_lng FROM delivery_orders
    WHERE is_delivered = 1 AND NOT isnan(customer_lat) AND NOT isnan(customer_lng)
),
sold AS (
    SELECT DISTINCT order_id, order_item_id, product_id, customer_state, customer_lat, customer_lng, lat, lng
    FROM lines_kept JOIN places USING (seller_id) JOIN homes USING (order_id) WHERE product_id IS NOT NULL
),
routes AS (
    SELECT s.order_id, s.order_item_id, s.customer_state,
           any_value(2 * 6371 * asin(sqrt(least(1, sin(radians(s.customer_lat - s.lat) / 2) ** 2
               + cos(radians(s.customer_lat)) * cos(radians(s.lat)) * sin(radians(s.customer_lng - s.lng) / 2) ** 2)))) AS km,
           min(2 * 6371 * asin(sqrt(least(1, sin(radians(s.customer_lat - o.lat) / 2) ** 2
               + cos(radians(s.customer_lat)) * cos(radians(o.lat)) * sin(radians(s.customer_lng - o.lng) / 2) ** 2)))) AS nearest
    FROM sold s JOIN offers o USING (product_id) GROUP BY 1, 2, 3
)
SELECT customer_state, count(*) AS items, avg(km) AS avg_distance_km, avg(nearest) AS avg_nearest_km,
       avg(CASE WHEN km <= nearest + 0.001 THEN 1.0 ELSE 0.0 END) AS nearest_share
FROM routes GROUP BY 1"""

ORACLES = {"sourcing_distance": SOURCING_DISTANCE_SQL}
