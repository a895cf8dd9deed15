"""DuckDB SQL for the final results of event streams in `streams` that have no batch equivalent."""

from clickmart.queries.behaviour_sql import SESSIONS
from clickmart.queries.common_sql import EVENTS
from clickmart.queries.enrichment_sql import VALIDATED_IPS

HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', event_at) AS hour_start, collection, count(*) AS event_count
    FROM {EVENTS} GROUP BY ALL
"""

LIVE_SESSIONS = f"SELECT * EXCLUDE (entry_kind, exit_kind) FROM ({SESSIONS})"

NEW_LOCATIONS = f"""
    WITH new AS (
        SELECT ip, ip_number FROM ({VALIDATED_IPS})
        WHERE verdict = 'valid' AND ip NOT IN (SELECT ip FROM ip_locations)
    ), held AS (
        SELECT * FROM new JOIN ip_ranges ON ip_number BETWEEN ip_from AND ip_to
    )
    SELECT ip, coalesce(country_code, '-') AS country_code,
           coalesce(country_name, '-') AS country_name, coalesce(region, '-') AS region,
           coalesce(city, '-') AS city
    FROM new LEFT JOIN held USING (ip)
"""
