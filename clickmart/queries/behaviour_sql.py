"""DuckDB reference SQL for the queries in `behaviour`, except the two graph queries."""

from clickmart.queries.common_sql import (
    DEVICE_EVENTS,
    EVENTS,
    count_where,
    parse_bigint,
)
from clickmart.queries.models_sql import (
    PRICED_CART_LINES,
    PURCHASED_LINES,
    UNIQUE_PRODUCTS,
)

TRAFFIC_BY_COUNTRY = f"""
    SELECT event_at::DATE AS event_date, country_code, count(*) AS events,
           count(DISTINCT nullif(device_id, '')) AS devices,
           {count_where("collection = 'checkout_success'")} AS purchases
    FROM {EVENTS}
    LEFT JOIN (SELECT ip, min(country_code) AS country_code FROM ip_locations GROUP BY ip)
        USING (ip)
    WHERE t IS NOT NULL GROUP BY ALL
"""

PRODUCT_CONVERSION = f"""
    WITH actions AS (
        SELECT _id, collection, product_id FROM raw_events
        WHERE collection IN ('view_product_detail', 'add_to_cart_action')
        UNION
        SELECT _id, collection, unnest(cart_products).product_id FROM raw_events
        WHERE collection = 'checkout_success'
    )
    SELECT product_id, product_name,
           {count_where("collection = 'view_product_detail'")} AS views,
           {count_where("collection = 'add_to_cart_action'")} AS cart_adds,
           {count_where("collection = 'checkout_success'")} AS purchases,
           purchases / nullif(views, 0) AS purchase_rate
    FROM actions LEFT JOIN ({UNIQUE_PRODUCTS}) USING (product_id)
    WHERE product_id <> '' GROUP BY product_id, product_name
"""

OPTION_POPULARITY = f"""
    WITH choices AS (
        SELECT product_id, unnest(option) AS o, false AS is_bought FROM {EVENTS}
        WHERE collection IN ('select_product_option', 'select_product_option_quality')
        UNION ALL
        SELECT l.product_id, unnest(l.option), true
        FROM (SELECT unnest(cart_products) AS l FROM {EVENTS} WHERE collection = 'checkout_success')
    )
    SELECT *, selections / nullif(sum(selections) OVER (PARTITION BY product_type, option_label), 0)
              AS selection_share
    FROM (
        SELECT product_type, o.option_label, o.value_label,
               {count_where("NOT is_bought")} AS selections, {count_where("is_bought")} AS bought
        FROM choices LEFT JOIN ({UNIQUE_PRODUCTS}) USING (product_id)
        WHERE o.option_label <> '' AND o.value_label <> '' GROUP BY ALL
    )
"""

RECOMMENDATION_RATES = f"""
    SELECT store_id, split_part(collection, '_recommendation_', 1) AS placement,
           {count_where("collection LIKE '%visible'")} AS visible,
           {count_where("collection LIKE '%noticed'")} AS noticed,
           {count_where("collection LIKE '%clicked'")} AS clicked,
           noticed / nullif(visible, 0) AS notice_rate, clicked / nullif(visible, 0) AS click_rate
    FROM {EVENTS}
    WHERE regexp_full_match(
        collection,
        '(product_detail|listing_page|landing_page)_recommendation_(visible|noticed|clicked)'
    )
    GROUP BY store_id, placement
"""

SEARCH_TERMS = rf"""
    SELECT term, count(*) AS searches, count(DISTINCT device_id) AS devices,
           {count_where("is_followed")} AS followed
    FROM (
        SELECT device_id, trim(regexp_replace(lower(key_search), '[\s\v]+', ' ', 'g'), ' ') AS term,
               EXISTS (
                   SELECT 1 FROM {DEVICE_EVENTS} v
                   WHERE v.device_id = s.device_id AND v.collection = 'view_product_detail'
                     AND v.t - s.t BETWEEN 1 AND 300
               ) AS is_followed
        FROM {DEVICE_EVENTS} s WHERE collection = 'search_box_action'
    )
    WHERE term <> '' GROUP BY term
"""

SESSIONS = f"""
    WITH marked AS (
        SELECT *, t - lag(t) OVER (PARTITION BY device_id ORDER BY t, _id) > 1800 AS opens
        FROM {DEVICE_EVENTS}
    ), numbered AS (
        SELECT *, {count_where("opens")} OVER (PARTITION BY device_id ORDER BY t, _id) AS visit
        FROM marked
    )
    SELECT device_id, min(event_at) AS session_start, max(event_at) AS session_end,
           count(*) AS event_count, first(collection ORDER BY t, _id) AS entry_kind,
           last(collection ORDER BY t, _id) AS exit_kind,
           {count_where("collection = 'checkout_success'")} > 0 AS purchased
    FROM numbered GROUP BY device_id, visit
"""


def _next_funnel_stage(
    prev_stage: str, event_type: str, time_col: str, prev_time_col: str
) -> str:
    return f"""(
        SELECT *, (
            SELECT min(t) FROM {DEVICE_EVENTS} e
            WHERE e.device_id = d.device_id AND e.store_id IS NOT DISTINCT FROM d.store_id
              AND e.collection = '{event_type}' AND e.t >= d.{prev_time_col}
        ) AS {time_col}
        FROM {prev_stage} d
    )"""


PURCHASE_FUNNEL = f"""
    WITH viewers AS (
        SELECT store_id, device_id, min(t) AS t1 FROM {DEVICE_EVENTS}
        WHERE collection = 'view_product_detail' GROUP BY ALL
    ), adders AS {_next_funnel_stage("viewers", "add_to_cart_action", "t2", "t1")},
    checkers AS {_next_funnel_stage("adders", "checkout", "t3", "t2")},
    buyers AS {_next_funnel_stage("checkers", "checkout_success", "t4", "t3")}
    SELECT store_id, count(t1) AS viewed, count(t2) AS added, count(t3) AS checked_out,
           count(t4) AS purchased, count(t4) / count(t1) AS conversion
    FROM buyers GROUP BY store_id
"""

ABANDONED_CARTS = f"""
    WITH latest AS (
        SELECT * FROM {DEVICE_EVENTS} WHERE collection IN ('view_shopping_cart', 'checkout')
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY t DESC, _id DESC) = 1
    )
    SELECT c.device_id, l.event_id, c.event_at AS cart_at, count(*) AS line_count,
           sum(l.price_usd * {parse_bigint("l.amount", 9)}) AS value_usd
    FROM latest c JOIN ({PRICED_CART_LINES}) l ON l.event_id = c._id
    WHERE c.event_at <= TIMESTAMP '2024-02-04' AND NOT EXISTS (
        SELECT 1 FROM {DEVICE_EVENTS} p
        WHERE p.device_id = c.device_id AND p.collection = 'checkout_success' AND p.t >= c.t
    )
    GROUP BY ALL
"""

CAMPAIGN_ATTRIBUTION = f"""
    WITH touches AS (
        SELECT * FROM {DEVICE_EVENTS}
        WHERE collection = 'view_product_detail' AND utm_source NOT IN ('', 'False', 'false')
    ), revenue AS (
        SELECT event_id, coalesce(sum(revenue_usd), 0) AS revenue_usd
        FROM ({PURCHASED_LINES}) GROUP BY event_id
    )
    SELECT r.event_id, v._id AS touch_event_id, v.utm_source, v.utm_medium, r.revenue_usd
    FROM revenue r JOIN {EVENTS} p ON p._id = r.event_id
    LEFT JOIN touches v ON v.device_id = p.device_id AND v.t BETWEEN p.t - 604800 AND p.t
    QUALIFY row_number() OVER (PARTITION BY p._id ORDER BY v.t DESC, v._id DESC) = 1
"""

WEEKLY_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT device_id, event_at::DATE - dayofweek(event_at)::INT AS week
        FROM {DEVICE_EVENTS}
    ), cohorts AS (
        SELECT device_id, min(week) AS cohort_week,
               count(*) OVER (PARTITION BY min(week)) AS cohort_devices
        FROM active GROUP BY device_id
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
           count(*) AS active_devices, cohort_devices, count(*) / cohort_devices AS retention
    FROM active JOIN cohorts USING (device_id) GROUP BY cohort_week, week, cohort_devices
"""
