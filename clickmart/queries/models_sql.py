"""DuckDB reference SQL for the queries in `models`."""

from clickmart.queries.common_sql import (
    EVENT_ROWS,
    EVENTS,
    PRICE_FORMAT,
    PRICE_NUMBER,
    parse_bigint,
    key,
)

DEDUPLICATED_EVENTS = """
    SELECT _id, collection, time_stamp, len(cart_products)::INT AS cart_line_count,
           count(*) AS copies
    FROM raw_events GROUP BY ALL
"""

STAGED_EVENTS = f"""
    SELECT * EXCLUDE (t, option, cart_products)
             RENAME (_id AS event_id, user_id_db AS customer_id, cat_id AS category_id,
                     ip AS ip_address),
           len(option)::INT AS option_count, len(cart_products)::INT AS cart_line_count
    FROM {EVENT_ROWS}
"""

EVENT_OPTIONS = """
    SELECT event_id, o.option_id, o.option_label, o.value_id, o.value_label
    FROM (SELECT _id AS event_id, unnest(option) AS o FROM raw_events)
"""

CART_LINES = """
    SELECT DISTINCT event_id, store_id, order_id, l.product_id, l.amount, l.price, l.currency
    FROM (SELECT _id AS event_id, store_id, order_id, unnest(cart_products) AS l FROM raw_events)
"""

STAGED_LOCATIONS = """
    SELECT * RENAME (ip AS ip_address, region AS region_name, city AS city_name) FROM ip_locations
"""

STAGED_PRODUCTS = """
    SELECT * EXCLUDE (source)
             RENAME (sku AS product_sku, attribute_set AS attribute_set_name,
                     type_id AS product_type_id, price AS base_price, category AS category_id)
    FROM product_details
"""

PRICE_PARSING_SUMMARY = f"""
    SELECT price, {PRICE_FORMAT} AS price_format, {PRICE_NUMBER} AS price_numeric,
           count(*) AS line_count
    FROM ({CART_LINES}) GROUP BY price
"""

PRICED_CART_LINES = f"""
    SELECT event_id, store_id, order_id, product_id, amount,
           {PRICE_NUMBER} * coalesce(rate_to_usd, 1) AS price_usd
    FROM ({CART_LINES}) LEFT JOIN (FROM exchange_rates WHERE currency <> '') USING (currency)
"""

PURCHASED_LINES = f"""
    SELECT *, price_usd * quantity AS revenue_usd
    FROM (
        SELECT e._id AS event_id, e.order_id, e.store_id, e.user_id_db AS customer_id,
               e.ip AS ip_address, e.event_at, l.product_id,
               {parse_bigint("l.amount", 9)} AS quantity, l.price_usd
        FROM {EVENTS} e LEFT JOIN ({PRICED_CART_LINES}) l ON l.event_id = e._id
        WHERE e.collection = 'checkout_success'
    )
"""

DIM_CUSTOMERS = f"""
    SELECT {key("user_id_db", "email_address")} AS customer_key, user_id_db AS customer_id,
           email_address, min(time_stamp) AS first_seen_at, max(time_stamp) AS last_seen_at
    FROM raw_events GROUP BY user_id_db, email_address
"""

_CALENDAR_COLUMNS = """
    strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d) AS year,
    quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
    strftime(d, '%U')::BIGINT AS week_of_year, day(d) AS day_of_month,
    dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name
"""

DIM_DATE = f"""
    SELECT {_CALENDAR_COLUMNS}
    FROM (SELECT DISTINCT event_at::DATE AS d FROM {EVENT_ROWS} WHERE t IS NOT NULL)
"""

DIM_DEVICES = f"""
    SELECT DISTINCT {key("device_id", "user_agent", "resolution")} AS device_key,
           device_id, user_agent, resolution
    FROM raw_events
"""

DIM_LOCATIONS = (
    f"SELECT DISTINCT md5(ip_address) AS location_key, * FROM ({STAGED_LOCATIONS})"
)

DIM_OPTIONS = f"""
    SELECT DISTINCT {key("option_id", "value_id")} AS option_key, * EXCLUDE (event_id)
    FROM ({EVENT_OPTIONS})
"""

_PRODUCT_COLUMNS = f"""
    {key("product_id", "product_name")} AS product_key, product_id, product_sku, product_name,
    product_type, attribute_set_name, base_price, min_price, max_price, gold_weight, gender,
    category_id, category_name, catalog_url
"""

DIM_PRODUCTS = f"""
    SELECT {_PRODUCT_COLUMNS}
    FROM (SELECT * REPLACE ({parse_bigint("product_id", 18)} AS product_id) FROM ({STAGED_PRODUCTS}))
"""

CURRENT_CUSTOMERS = f"""
    SELECT md5(user_id_db) AS customer_key, user_id_db AS customer_id,
           first(email_address ORDER BY t DESC NULLS LAST, _id DESC)
               FILTER (email_address <> '') AS email_address,
           min(event_at) AS first_seen_at, max(event_at) AS last_seen_at
    FROM {EVENT_ROWS} WHERE user_id_db <> '' GROUP BY user_id_db
"""

UNIQUE_LOCATIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS place_count
    FROM ({DIM_LOCATIONS})
    QUALIFY row_number() OVER (
        PARTITION BY ip_address ORDER BY country_code, country_name, region_name, city_name
    ) = 1
"""

UNIQUE_PRODUCTS = f"""
    SELECT {_PRODUCT_COLUMNS} FROM ({STAGED_PRODUCTS}) WHERE product_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_sku DESC, product_name DESC, attribute_set_name DESC, base_price DESC,
                 catalog_url DESC, category_id DESC, category_name DESC, gender DESC,
                 gold_weight DESC, max_price DESC, min_price DESC, product_type DESC
    ) = 1
"""

DATE_SPINE = f"""
    WITH daily AS (SELECT event_at::DATE AS d, count(*) AS n FROM {EVENTS} GROUP BY 1),
    days AS (
        SELECT DATE '2020-01-01' + unnest(range(max(d) - DATE '2019-12-31'))::INT AS d FROM daily
    )
    SELECT {_CALENDAR_COLUMNS}, coalesce(n, 0) AS event_count FROM days LEFT JOIN daily USING (d)
"""

EMAIL_HISTORY = f"""
    WITH marked AS (
        SELECT *, email_address IS DISTINCT FROM
                  lag(email_address) OVER (PARTITION BY user_id_db ORDER BY t, _id) AS changed
        FROM {EVENTS} WHERE t IS NOT NULL AND user_id_db <> '' AND email_address <> ''
    ), numbered AS (
        SELECT *, sum(changed::INT) OVER (PARTITION BY user_id_db ORDER BY t, _id)::INT AS version
        FROM marked
    )
    SELECT user_id_db AS customer_id, version, email_address, min(event_at) AS valid_from,
           lead(min(event_at)) OVER (PARTITION BY user_id_db ORDER BY version) AS valid_to,
           valid_to IS NULL AS is_current, count(*) AS event_count
    FROM numbered GROUP BY user_id_db, version, email_address
"""

FACT_SALES_ORDER = f"""
    WITH sold AS (
        SELECT e._id AS event_id, e.order_id, l.product_id, e.store_id, e.is_paypal, l.price_usd,
               l.amount, e.event_at::DATE AS full_date, e.user_id_db AS customer_id,
               {parse_bigint("l.product_id", 18)} AS number, e.ip AS ip_address
        FROM {EVENT_ROWS} e LEFT JOIN ({PRICED_CART_LINES}) l ON l.event_id = e._id
        WHERE e.collection = 'checkout_success'
    )
    SELECT sold.* EXCLUDE (full_date, customer_id, number, ip_address),
           date_key, customer_key, product_key, location_key
    FROM sold
    LEFT JOIN ({DIM_DATE}) USING (full_date)
    LEFT JOIN ({DIM_CUSTOMERS}) USING (customer_id)
    LEFT JOIN (SELECT product_id AS number, product_key FROM ({DIM_PRODUCTS})) USING (number)
    LEFT JOIN ({DIM_LOCATIONS}) USING (ip_address)
"""

FACT_SALES_PARTITIONED = f"""
    SELECT e._id AS event_id, e.order_id, l.product_id, e.store_id, e.is_paypal, l.price_usd,
           l.amount, e.event_at::DATE AS event_date,
           strftime(e.event_at, '%Y%m%d')::BIGINT AS date_key,
           customer_key, product_key, location_key
    FROM (SELECT * FROM {EVENTS} WHERE collection = 'checkout_success') e
    LEFT JOIN ({PRICED_CART_LINES}) l ON l.event_id = e._id
    LEFT JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = e.user_id_db
    LEFT JOIN ({UNIQUE_PRODUCTS}) p ON p.product_id = l.product_id
    LEFT JOIN ({UNIQUE_LOCATIONS}) a ON a.ip_address = e.ip
"""

PUBLISHED_MODELS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{layer}' AS layer, '{materialization}' AS stored_as,
               count(*) AS row_count FROM ({query})"""
    for model, layer, materialization, query in [
        ("stg_events", "staging", "table", STAGED_EVENTS),
        ("stg_events__options", "staging", "view", EVENT_OPTIONS),
        ("stg_events__cart_products", "staging", "view", CART_LINES),
        ("stg_locations", "staging", "view", STAGED_LOCATIONS),
        ("stg_products", "staging", "view", STAGED_PRODUCTS),
        ("dim_customers", "marts", "table", DIM_CUSTOMERS),
        ("dim_date", "marts", "table", DIM_DATE),
        ("dim_devices", "marts", "table", DIM_DEVICES),
        ("dim_locations", "marts", "table", DIM_LOCATIONS),
        ("dim_options", "marts", "table", DIM_OPTIONS),
        ("dim_products", "marts", "table", DIM_PRODUCTS),
        ("fact_sales_order", "marts", "table", FACT_SALES_ORDER),
    ]
)
