"""DuckDB reference SQL for the IP validation query in `enrichment`."""

VALIDATED_IPS = r"""
    WITH addresses AS (
        SELECT ip, count(DISTINCT _id) AS event_count,
               try_cast(string_split(ip, '.') AS BIGINT[]) AS n,
               regexp_full_match(ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
                   AND list_max(n) < 256 AS is_valid
        FROM raw_events GROUP BY ip
    )
    SELECT ip,
           CASE WHEN coalesce(ip, '') IN ('', '-') THEN 'missing'
                WHEN is_valid THEN 'valid' ELSE 'unparsable' END AS verdict,
           CASE WHEN is_valid THEN ((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4] END AS ip_number,
           event_count
    FROM addresses
"""
