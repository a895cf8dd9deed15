"""Example-based tests for what counts as a sale and how duplicates are handled."""

from datetime import date

import pytest

from clickmart import kinds, schemas
from clickmart.operators import dimensions, pricing, staging
from clickmart.plans import repair, star
from clickmart.sources.inputs import read_input
from clickmart.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_df,
    make_raw_event,
    make_staged_events,
    read_table_rows,
    task_metrics,
)


def make_cart_line(product_id="7", price="10.00", currency="USD", option=()):
    return dict(
        product_id=product_id, amount="2", price=price, currency=currency, option=option
    )


def make_purchase_event(*cart_lines, kind=kinds.PURCHASE):
    return make_raw_event(
        "p", kind, 0, user_id_db="c", email_address="a", cart_products=cart_lines
    )


@pytest.fixture(scope="module")
def rates(spark):
    return make_df(spark, "exchange_rates", [{"currency": "EUR", "rate_to_usd": 1.25}])


SALES_FACT_CASES = {
    "a checkout is no sale": (
        [make_purchase_event(make_cart_line(), kind=kinds.CHECKOUT)],
        [],
    ),
    "an empty cart keeps a row": ([make_purchase_event()], [(None, None, False)]),
    "options do not tell lines apart": (
        [make_purchase_event(make_cart_line(), make_cart_line(option=[{}]))],
        [("7", 10.0, True)],
    ),
    "price texts do": (
        [make_purchase_event(make_cart_line(), make_cart_line(price="10,00"))],
        [("7", 10.0, True)] * 2,
    ),
    "an unknown currency counts as dollars": (
        [
            make_purchase_event(
                make_cart_line(currency="EUR"), make_cart_line(currency="eur")
            )
        ],
        [("7", 12.5, True), ("7", 10.0, True)],
    ),
    "product ids match as numbers": (
        [make_purchase_event(make_cart_line("007"), make_cart_line("gift-card"))],
        [("007", 10.0, True), ("gift-card", 10.0, False)],
    ),
    "a repeated load doubles a sale": (
        [make_purchase_event(make_cart_line())] * 2,
        [("7", 10.0, True)] * 2,
    ),
    "so does a second email": (
        [
            make_purchase_event(make_cart_line()),
            make_raw_event("v", kinds.SEARCH, 9, user_id_db="c", email_address="b"),
        ],
        [("7", 10.0, True)] * 2,
    ),
}


@pytest.mark.parametrize(
    "rows, expected", SALES_FACT_CASES.values(), ids=SALES_FACT_CASES
)
def test_sales_order_fact(spark, rates, rows, expected):
    events_df = make_staged_events(spark, rows)
    locations_df = staging.stage_locations(make_df(spark, "ip_locations", []))
    products_df = staging.stage_products(
        make_df(spark, "product_details", [{"product_id": "7"}])
    )
    fact_df = star.build_fact_model(
        events_df,
        rates,
        star.build_dimension_models(events_df, locations_df, products_df),
    )
    assert_same_rows(
        fact_df.selectExpr("product_id", "price_usd", "isnotnull(product_key)"),
        expected,
    )


def test_purchased_lines_deduplicates_reloaded_events(spark, rates):
    lines_df = pricing.purchased_lines(
        make_staged_events(
            spark, [make_purchase_event(make_cart_line(currency="EUR"))] * 9
        ),
        rates,
    )
    assert_same_rows(lines_df.select("quantity", "revenue_usd"), [(2, 25.0)])


def test_date_spine_extends_to_end_date(spark):
    events_df = make_staged_events(
        spark, [make_raw_event(event_id, None, 1577923200) for event_id in "aab"]
    )
    spine_df = dimensions.date_spine(events_df, end=date(2020, 1, 3)).select(
        "date_key", "event_count"
    )
    assert_same_rows(spine_df, [(20200101, 0), (20200102, 2), (20200103, 0)])


def test_deduplication_preserves_schema_and_returns_removed_count(
    spark, warehouse, awkward_dir
):
    rows = read_table_rows(awkward_dir, "raw_events")
    target = Table(warehouse.raw, "repaired")
    unique_rows = {row["_id"]: row for row in rows}.values()
    removed_count = repair.deduplicate_events(
        read_input(spark, awkward_dir, "raw_events"), target
    )
    assert removed_count == len(rows) - len(unique_rows) > 0
    assert target.read().schema == schemas.RAW_EVENTS
    assert_same_rows(target.read(), unique_rows)


def make_search_events(count):
    return [make_raw_event(f"event-{i}", kinds.SEARCH, i) for i in range(count)]


def test_deduplication_shuffles_only_ids_for_unique_events(spark, warehouse, tmp_path):
    events_df = make_df(
        spark, "raw_events", make_search_events(1000) + make_search_events(10)
    )
    with task_metrics(spark, tmp_path) as dedup_metrics:
        assert (
            repair.deduplicate_events(events_df, Table(warehouse.raw, "repaired")) == 10
        )
    (tmp_path / "whole").mkdir()
    with task_metrics(spark, tmp_path / "whole") as distinct_metrics:
        events_df.distinct().collect()

    def sum_shuffle_bytes(metrics):
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in metrics
        )

    assert sum_shuffle_bytes(dedup_metrics) < 0.75 * sum_shuffle_bytes(distinct_metrics)


@pytest.mark.parametrize(
    "singles, buckets", [(0, 1 << 20), (100, 1 << 20), (100, 16), (100, 1)]
)
def test_deduplication_removes_only_exact_duplicates(
    spark, warehouse, monkeypatch, singles, buckets
):
    monkeypatch.setattr(repair, "_BUCKETS", buckets)
    edge_cases = [
        (None, 1),
        (None, 1),
        (None, 2),
        ("", None),
        ("", None),
        ("a", 1),
        ("a", 1),
        ("a", 2),
    ]
    rows = make_search_events(singles) + [
        make_raw_event(event_id, None, timestamp) for event_id, timestamp in edge_cases
    ]
    events_df = make_df(spark, "raw_events", rows)
    target = Table(warehouse.raw, "repaired")
    duplicates = repair.find_duplicates(events_df)
    assert repair.deduplicate_events(events_df, target, duplicates) == 3

    expected = [
        (None, "1", 1),
        (None, "2", 1),
        ("", None, 2),
        ("a", "1", 3),
        ("a", "2", 3),
    ]
    expected += [
        (row["_id"], row["time_stamp"], 1) for row in make_search_events(singles)
    ]
    copy_counts_df = repair.with_copy_count(target.read(), duplicates)
    assert_same_rows(copy_counts_df.select("_id", "time_stamp", "copies"), expected)


@pytest.mark.parametrize("count", [0, 3])
def test_deduplication_keeps_all_rows_when_no_duplicates(spark, warehouse, count):
    events_df = make_df(spark, "raw_events", make_search_events(count))
    target = Table(warehouse.raw, "repaired")
    assert repair.deduplicate_events(events_df, target) == 0
    assert_same_rows(target.read(), events_df)
