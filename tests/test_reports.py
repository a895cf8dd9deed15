"""Test boundary conditions and tie-breaking in the sales and behaviour reports."""

from clickmart import kinds
from clickmart.queries import behaviour, sales
from clickmart.queries.common import CHECK_TIME
from tests.support import assert_same_rows, make_raw_event, write_tables

SECONDS_PER_DAY = 86_400
CHECK_EPOCH_SECONDS = int(CHECK_TIME.timestamp())


def write_event_data(folder, events):
    """Write (device_id, event_type, timestamp, fields) events to a data folder with sequential IDs."""
    rows = [
        make_raw_event(
            f"e{i:02d}", event_type, timestamp, device_id=device_id, **fields
        )
        for i, (device_id, event_type, timestamp, fields) in enumerate(events)
    ]
    return write_tables(folder, raw_events=rows)


def make_cart_fields(price="10.00", amount="1", product="7"):
    line = {"product_id": product, "amount": amount, "price": price, "currency": "USD"}
    return {"cart_products": [line]}


def test_campaign_attribution_window_is_exactly_seven_days(spark, tmp_path):
    touchpoints = [
        ("edge", 7 * SECONDS_PER_DAY),
        ("old", 7 * SECONDS_PER_DAY + 1),
        ("late", -1),
        ("tie", 0),
        ("tie", 0),
    ]
    events = [
        (
            device_id,
            kinds.PRODUCT_VIEW,
            CHECK_EPOCH_SECONDS - age,
            {"utm_source": f"{device_id}{i}"},
        )
        for i, (device_id, age) in enumerate(touchpoints)
    ]
    events += [
        (device_id, kinds.PURCHASE, CHECK_EPOCH_SECONDS, make_cart_fields(amount="3"))
        for device_id in dict(touchpoints)
    ]
    attribution_df = behaviour.campaign_attribution(
        spark, write_event_data(tmp_path, events)
    )
    assert_same_rows(
        attribution_df.select("event_id", "utm_source", "revenue_usd"),
        [
            ("e05", "edge0", 30.0),
            ("e06", None, 30.0),
            ("e07", None, 30.0),
            ("e08", "tie4", 30.0),
        ],
    )


def test_search_follow_up_window_is_1_to_300_seconds(spark, tmp_path):
    events = []
    for delay in (0, 1, 300, 301):
        events.append(
            (
                f"d{delay}",
                kinds.SEARCH,
                CHECK_EPOCH_SECONDS,
                {"key_search": f" After  {delay}"},
            )
        )
        events.append(
            (f"d{delay}", kinds.PRODUCT_VIEW, CHECK_EPOCH_SECONDS + delay, {})
        )
    assert_same_rows(
        behaviour.search_terms(spark, write_event_data(tmp_path, events)).select(
            "term", "followed"
        ),
        [("after 0", 0), ("after 1", 1), ("after 300", 1), ("after 301", 0)],
    )


def test_cart_is_abandoned_after_exactly_24_hours(spark, tmp_path):
    events = [
        (
            "edge",
            kinds.CHECKOUT,
            CHECK_EPOCH_SECONDS - SECONDS_PER_DAY,
            make_cart_fields(amount="2"),
        ),
        (
            "fresh",
            kinds.CHECKOUT,
            CHECK_EPOCH_SECONDS - SECONDS_PER_DAY + 1,
            make_cart_fields(),
        ),
        (
            "bought",
            kinds.CHECKOUT,
            CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY,
            make_cart_fields(),
        ),
        (
            "bought",
            kinds.PURCHASE,
            CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY,
            make_cart_fields(),
        ),
        (
            "again",
            kinds.PURCHASE,
            CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY - 1,
            make_cart_fields(),
        ),
        (
            "again",
            kinds.CHECKOUT,
            CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY,
            make_cart_fields(),
        ),
        (
            "emptied",
            kinds.CHECKOUT,
            CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY,
            make_cart_fields(),
        ),
        ("emptied", kinds.CHECKOUT, CHECK_EPOCH_SECONDS - 2 * SECONDS_PER_DAY, {}),
    ]
    carts_df = behaviour.abandoned_carts(spark, write_event_data(tmp_path, events))
    assert_same_rows(
        carts_df.select("device_id", "value_usd"), [("edge", 20.0), ("again", 10.0)]
    )


def test_funnel_stages_require_non_decreasing_timestamps(spark, tmp_path):
    stages = (kinds.PRODUCT_VIEW, kinds.CART_ADD, kinds.CHECKOUT, kinds.PURCHASE)
    timestamps_by_device = {
        "at once": (5, 5, 5, 5),
        "adds first": (5, 4, 6, 7),
        "pays first": (5, 6, 8, 7),
    }
    events = [
        (device_id, event_type, timestamp, {"store_id": "s"})
        for device_id, timestamps in timestamps_by_device.items()
        for event_type, timestamp in zip(stages, timestamps)
    ]
    funnel_df = behaviour.purchase_funnel(spark, write_event_data(tmp_path, events))
    assert_same_rows(funnel_df, [("s", 3, 2, 2, 1, 1 / 3)])


def test_customers_with_equal_values_share_a_score(spark, tmp_path):
    spend_by_customer = {
        "a": "1.00",
        "b": "2.00",
        "c": "2.00",
        "d": "2.00",
        "e": "9.00",
    }
    events = [
        (
            customer_id,
            kinds.PURCHASE,
            CHECK_EPOCH_SECONDS,
            make_cart_fields(price) | {"user_id_db": customer_id},
        )
        for customer_id, price in spend_by_customer.items()
    ]
    scores_df = sales.customer_value(spark, write_event_data(tmp_path, events))
    assert_same_rows(
        scores_df.select("customer_id", "recency_score", "revenue_score"),
        [("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", 1, 2), ("e", 1, 5)],
    )


def test_product_ranking_breaks_ties_by_lexicographic_id(spark, tmp_path):
    units_sold = {"9": "1", "10": "1", "5": "2"}
    events = [
        (
            "d",
            kinds.PURCHASE,
            CHECK_EPOCH_SECONDS,
            make_cart_fields(amount=units_sold[product_id], product=product_id),
        )
        for product_id in units_sold
    ]
    ranked_df = sales.top_products_by_category(
        spark, write_event_data(tmp_path, events)
    )
    assert_same_rows(
        ranked_df.select("position", "product_id", "unit_share"),
        [(1, "5", 0.5), (2, "10", 0.25), (3, "9", 0.25)],
    )
