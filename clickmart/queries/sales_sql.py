"""DuckDB SQL equivalents of the queries in `sales`."""

from clickmart.queries.models_sql import (
    PURCHASED_LINES,
    UNIQUE_LOCATIONS,
    UNIQUE_PRODUCTS,
)

DAILY_STORE_REVENUE = f"""
    SELECT *, sum(revenue_usd) OVER (
        PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS revenue_7d_usd
    FROM (
        SELECT store_id, event_at::DATE AS sale_date, count(DISTINCT event_id) AS purchases,
               coalesce(sum(quantity), 0)::BIGINT AS units,
               coalesce(sum(revenue_usd), 0) AS revenue_usd
        FROM ({PURCHASED_LINES}) WHERE event_at IS NOT NULL GROUP BY ALL
    )
"""

REVENUE_BY_GEOGRAPHY = f"""
    SELECT CASE grouping(country_code, region_name, city_name)
               WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total'
           END AS level,
           country_code, region_name, city_name, count(DISTINCT event_id) AS purchases,
           count(DISTINCT nullif(customer_id, '')) AS customers,
           coalesce(sum(revenue_usd), 0) AS revenue_usd
    FROM ({PURCHASED_LINES}) LEFT JOIN ({UNIQUE_LOCATIONS}) USING (ip_address)
    GROUP BY ROLLUP (country_code, region_name, city_name)
"""

TOP_PRODUCTS = f"""
    SELECT category_name,
           row_number() OVER (PARTITION BY category_name ORDER BY units DESC, product_id)::INT
               AS position,
           product_id, product_name, units, revenue_usd,
           units / nullif(sum(units) OVER (PARTITION BY category_name), 0) AS unit_share
    FROM (
        SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
               coalesce(sum(revenue_usd), 0) AS revenue_usd
        FROM ({PURCHASED_LINES}) WHERE product_id <> '' GROUP BY product_id
    ) LEFT JOIN ({UNIQUE_PRODUCTS}) USING (product_id)
    QUALIFY position <= 5
"""


def _quintile(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_VALUE = f"""
    SELECT *, {_quintile("last_purchase_date")} AS recency_score,
           {_quintile("purchases")} AS frequency_score,
           {_quintile("round(revenue_usd, 2)")} AS revenue_score
    FROM (
        SELECT customer_id, count(DISTINCT event_id) AS purchases,
               coalesce(sum(revenue_usd), 0) AS revenue_usd,
               max(event_at)::DATE AS last_purchase_date
        FROM ({PURCHASED_LINES}) WHERE event_at IS NOT NULL AND customer_id <> ''
        GROUP BY customer_id
    )
"""

CO_PURCHASED_PRODUCTS = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS baskets
        FROM (
            SELECT DISTINCT _id, unnest(cart_products).product_id AS product
            FROM raw_events WHERE collection = 'checkout_success'
        ) WHERE product <> ''
    )
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
           count(*) * (SELECT count(DISTINCT _id) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a._id = b._id AND a.product < b.product
    GROUP BY a.product, b.product, a.baskets, b.baskets
"""
