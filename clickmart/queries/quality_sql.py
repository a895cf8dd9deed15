"""DuckDB SQL equivalents of the exact (non-approximate) queries in `quality`."""

from clickmart.queries import models_sql as models
from clickmart.queries.common_sql import (
    EVENT_ROWS,
    PRICE_FORMAT,
    PRICE_NUMBER,
    count_where,
)

_PROFILE_MEASURES = [
    *[
        ("row_counts", table, "count(*)", table)
        for table in ("raw_events", "ip_locations", "product_details")
    ],
    *[
        ("null_counts", column, f"count(*) - count({column})", "raw_events")
        for column in (
            "_id",
            "store_id",
            "ip",
            "collection",
            "time_stamp",
            "product_id",
        )
    ],
    *[
        ("distinct_counts", column, f"count(DISTINCT {column})", "raw_events")
        for column in ("store_id", "collection", "ip", "device_id")
    ],
    ("locations", "total_rows", "count(*)", "ip_locations"),
    ("locations", "distinct_ips", "count(DISTINCT ip)", "ip_locations"),
    ("locations", "distinct_countries", "count(DISTINCT country_code)", "ip_locations"),
    ("locations", "null_country", "count(*) - count(country_code)", "ip_locations"),
    ("products", "total_rows", "count(*)", "product_details"),
    ("products", "distinct_products", "count(DISTINCT product_id)", "product_details"),
    (
        "products",
        "distinct_categories",
        "count(DISTINCT category_name)",
        "product_details",
    ),
    (
        "products",
        "missing_name",
        "count(*) - count(nullif(product_name, ''))",
        "product_details",
    ),
]

RAW_TABLE_PROFILE = """
    SELECT 'event_distribution' AS report, collection AS metric, count(*) AS value
    FROM raw_events GROUP BY collection
""" + "".join(
    f" UNION ALL SELECT '{report}', '{metric}', {agg_expr} FROM {table}"
    for report, metric, agg_expr, table in _PROFILE_MEASURES
)

_PRIMARY_KEYS = [
    ("stg_events", "event_id", models.STAGED_EVENTS),
    ("dim_customers", "customer_key", models.DIM_CUSTOMERS),
    ("dim_date", "date_key", models.DIM_DATE),
    ("dim_devices", "device_key", models.DIM_DEVICES),
    ("dim_locations", "location_key", models.DIM_LOCATIONS),
    ("dim_options", "option_key", models.DIM_OPTIONS),
    ("dim_products", "product_key", models.DIM_PRODUCTS),
]
_FACT_KEYS = [
    ("fact_sales_order", column, models.FACT_SALES_ORDER)
    for column in (
        "event_id",
        "date_key",
        "customer_key",
        "product_key",
        "location_key",
    )
]


def _build_key_test_sql(model: str, column: str, test: str, failures_sql: str) -> str:
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test,
               count(*) AS failures, count(*) = 0 AS passed
        FROM ({failures_sql})
    """


KEY_TESTS = " UNION ALL ".join(
    [
        _build_key_test_sql(
            model,
            key,
            "unique",
            f"SELECT 1 FROM ({sql}) GROUP BY {key} HAVING count({key}) > 1",
        )
        for model, key, sql in _PRIMARY_KEYS
    ]
    + [
        _build_key_test_sql(
            model, key, "not_null", f"SELECT 1 FROM ({sql}) WHERE {key} IS NULL"
        )
        for model, key, sql in _PRIMARY_KEYS + _FACT_KEYS
    ]
)

FRESHNESS = f"""
    SELECT *, CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
                   WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
    FROM (
        SELECT if(grouping(store_id) = 1, 'all', 'store') AS scope, store_id,
               max(event_at) FILTER (event_at <= TIMESTAMP '2024-02-05') AS latest_event_at,
               date_diff('second', latest_event_at, TIMESTAMP '2024-02-05') AS age_seconds
        FROM {EVENT_ROWS} GROUP BY ROLLUP (store_id)
    )
"""

FANOUT = f"""
    SELECT *, fact_rows - greatest(line_count, 1) AS extra_rows
    FROM (
        SELECT _id AS event_id, event_copies,
               (SELECT count(*) FROM ({models.CART_LINES}) x
                WHERE x.event_id = e._id) AS line_count,
               (SELECT count(*) FROM ({models.DIM_CUSTOMERS}) x
                WHERE x.customer_id = e.user_id_db) AS customer_matches,
               (SELECT count(*) FROM ({models.DIM_LOCATIONS}) x
                WHERE x.ip_address = e.ip) AS location_matches,
               (SELECT count(*) FROM ({models.FACT_SALES_ORDER}) x
                WHERE x.event_id = e._id) AS fact_rows
        FROM (
            SELECT _id, user_id_db, ip, count(*) AS event_copies
            FROM raw_events WHERE collection = 'checkout_success' GROUP BY ALL
        ) e
    )
"""

DUPLICATE_ORDERS = rf"""
    WITH lines AS (
        SELECT * REPLACE (regexp_replace(order_id, '(\d)\.0$', '\1') AS order_id)
        FROM ({models.PURCHASED_LINES}) WHERE order_id <> ''
    ), marked AS (
        SELECT *, first(event_id) OVER (
            PARTITION BY store_id, order_id ORDER BY event_at NULLS LAST, event_id
        ) AS first_event_id
        FROM lines
    )
    SELECT store_id, order_id, count(DISTINCT event_id) AS purchase_events, first_event_id,
           coalesce(sum(revenue_usd) FILTER (event_id <> first_event_id), 0) AS excess_revenue_usd
    FROM marked GROUP BY store_id, order_id, first_event_id HAVING purchase_events > 1
"""

PRICE_QUALITY = f"""
    SELECT store_id, currency, count(*) AS line_count,
           {count_where("format = 'missing'")} AS missing_prices,
           {count_where("format = 'other' AND number IS NOT NULL")} AS guessed_prices,
           {count_where("format = 'other' AND number IS NULL")} AS unreadable_prices,
           count(rate_to_usd) > 0 AS has_rate
    FROM (SELECT *, {PRICE_FORMAT} AS format, {PRICE_NUMBER} AS number FROM ({models.CART_LINES}))
    LEFT JOIN exchange_rates USING (currency)
    GROUP BY store_id, currency
"""
