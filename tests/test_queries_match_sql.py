"""Check each query expressible in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickmart.queries import (
    behaviour,
    behaviour_sql,
    enrichment,
    enrichment_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
    transfer,
    transfer_sql,
)
from tests.support import assert_same_rows, query_duckdb

REFERENCE_SQL = {
    enrichment.screen_ips: enrichment_sql.VALIDATED_IPS,
    transfer.export_lookups_jsonl: transfer_sql.LOOKUP_TOTALS,
    transfer.route_landing_files: transfer_sql.ROUTED_UPLOADS,
    transfer.notice_delivery_report: transfer_sql.NOTICE_DELIVERIES,
    models.deduplicate_raw_events: models_sql.DEDUPLICATED_EVENTS,
    models.stage_events: models_sql.STAGED_EVENTS,
    models.stage_event_options: models_sql.EVENT_OPTIONS,
    models.stage_cart_lines: models_sql.CART_LINES,
    models.stage_locations: models_sql.STAGED_LOCATIONS,
    models.stage_products: models_sql.STAGED_PRODUCTS,
    models.parse_cart_prices: models_sql.PRICE_PARSING_SUMMARY,
    models.priced_cart_lines: models_sql.PRICED_CART_LINES,
    models.purchased_lines: models_sql.PURCHASED_LINES,
    models.dim_customers: models_sql.DIM_CUSTOMERS,
    models.dim_date: models_sql.DIM_DATE,
    models.dim_devices: models_sql.DIM_DEVICES,
    models.dim_locations: models_sql.DIM_LOCATIONS,
    models.dim_options: models_sql.DIM_OPTIONS,
    models.dim_products: models_sql.DIM_PRODUCTS,
    models.dim_customers_current: models_sql.CURRENT_CUSTOMERS,
    models.dim_locations_unique: models_sql.UNIQUE_LOCATIONS,
    models.dim_products_unique: models_sql.UNIQUE_PRODUCTS,
    models.dim_date_spine: models_sql.DATE_SPINE,
    models.customer_email_history: models_sql.EMAIL_HISTORY,
    models.fact_sales_order: models_sql.FACT_SALES_ORDER,
    models.fact_sales_partitioned: models_sql.FACT_SALES_PARTITIONED,
    models.build_star_schema: models_sql.PUBLISHED_MODELS,
    quality.profile_raw_tables: quality_sql.RAW_TABLE_PROFILE,
    quality.star_data_tests: quality_sql.KEY_TESTS,
    quality.source_freshness: quality_sql.FRESHNESS,
    quality.fact_fanout_audit: quality_sql.FANOUT,
    quality.duplicate_orders: quality_sql.DUPLICATE_ORDERS,
    quality.price_quality_audit: quality_sql.PRICE_QUALITY,
    sales.daily_store_revenue: sales_sql.DAILY_STORE_REVENUE,
    sales.revenue_by_geography: sales_sql.REVENUE_BY_GEOGRAPHY,
    sales.top_products_by_category: sales_sql.TOP_PRODUCTS,
    sales.customer_value: sales_sql.CUSTOMER_VALUE,
    sales.products_bought_together: sales_sql.CO_PURCHASED_PRODUCTS,
    behaviour.traffic_by_country: behaviour_sql.TRAFFIC_BY_COUNTRY,
    behaviour.product_conversion: behaviour_sql.PRODUCT_CONVERSION,
    behaviour.option_popularity: behaviour_sql.OPTION_POPULARITY,
    behaviour.recommendation_click_rates: behaviour_sql.RECOMMENDATION_RATES,
    behaviour.search_terms: behaviour_sql.SEARCH_TERMS,
    behaviour.device_sessions: behaviour_sql.SESSIONS,
    behaviour.purchase_funnel: behaviour_sql.PURCHASE_FUNNEL,
    behaviour.abandoned_carts: behaviour_sql.ABANDONED_CARTS,
    behaviour.campaign_attribution: behaviour_sql.CAMPAIGN_ATTRIBUTION,
    behaviour.weekly_retention: behaviour_sql.WEEKLY_RETENTION,
    streams.stream_locate_new_ips: streams_sql.NEW_LOCATIONS,
    streams.stream_sales_fact: models_sql.FACT_SALES_PARTITIONED,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_customer_upsert: models_sql.CURRENT_CUSTOMERS,
    streams.stream_device_sessions: streams_sql.LIVE_SESSIONS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each small query uses only one core."""

    def assert_matches_reference(query):
        expected = query_duckdb(data_dir, REFERENCE_SQL[query])
        assert expected
        assert_same_rows(query(spark, data_dir), expected)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(assert_matches_reference, query)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
