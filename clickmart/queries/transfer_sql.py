"""DuckDB SQL equivalents of the queries in `transfer` that do not parse JSON."""

from clickmart import schemas

LOOKUP_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (v = '') AS empty_count, count(DISTINCT v) AS distinct_count,
           coalesce(sum(length(v)), 0)::BIGINT AS total_length
    FROM (SELECT coalesce({column}, '') AS v FROM {table})
    """
    for table, schema in [
        ("ip_locations", schemas.IP_LOCATIONS),
        ("product_details", schemas.PRODUCT_DETAILS),
    ]
    for column in schema.names
)

ROUTED_UPLOADS = r"""
    SELECT upload_id, name,
           nullif(regexp_extract(
               name, '(?s)^processed/(summary|ip_locations|product_details)/.*\.jsonl$', 1
           ), '') AS table_name,
           CASE WHEN table_name = 'summary' THEN 'declared'
                WHEN table_name IS NOT NULL THEN 'detected' END AS schema_mode,
           upload_id = min(upload_id) OVER (PARTITION BY name) AS is_first
    FROM landing_files
"""

NOTICE_DELIVERIES = """
    SELECT name, count(uploaded_at) AS uploads, count(DISTINCT message_id) AS messages,
           count(delivered_at) AS deliveries,
           (epoch_us(min(delivered_at)) - epoch_us(min(uploaded_at))) / 1e6 AS first_delay_seconds,
           CASE WHEN uploads = 0 THEN 'no_file' WHEN deliveries = 0 THEN 'unannounced'
                WHEN deliveries > messages THEN 'redelivered' ELSE 'ok' END AS state
    FROM (SELECT name, uploaded_at FROM landing_files UNION ALL BY NAME SELECT * FROM file_notices)
    GROUP BY name
"""
