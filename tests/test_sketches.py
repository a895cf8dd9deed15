"""Test that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from clickmart.queries import quality
from clickmart.queries.common_sql import EVENT_ROWS
from clickmart.queries.models_sql import PRICED_CART_LINES
from tests.support import collect_dicts, query_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    """Replace the sample dataset with the large one, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_reach_per_day_week_and_overall(spark, data_dir):
    period_starts = {"day": "d", "week": "d - dayofweek(d)::INT", "all": "NULL::DATE"}
    exact_counts = {
        (period, row["start"]): [row["devices"], row["addresses"]]
        for period, start in period_starts.items()
        for row in query_duckdb(
            data_dir,
            f"""SELECT {start} AS start, count(DISTINCT device_id) AS devices,
                       count(DISTINCT ip) AS addresses
                FROM (SELECT *, event_at::DATE AS d FROM {EVENT_ROWS}) WHERE d IS NOT NULL
                GROUP BY start""",
        )
    }
    estimates = quality.approx_daily_reach(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for period, start, *counts in estimates:
        assert counts == pytest.approx(exact_counts[period, start], rel=0.03)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    query = f"""SELECT store_id, list(price_usd ORDER BY price_usd) AS prices
                FROM ({PRICED_CART_LINES}) WHERE price_usd IS NOT NULL GROUP BY store_id"""
    prices_by_store = {
        row["store_id"]: row["prices"] for row in query_duckdb(data_dir, query)
    }
    estimates = quality.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_store)
    for store_id, count, *quantiles in estimates:
        prices = prices_by_store[store_id]
        tolerance = 0.01 * count + 1
        assert count == len(prices)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(prices, price * (1 - 1e-12)) + 1
            max_rank = bisect_right(prices, price * (1 + 1e-12))
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_values(spark, data_dir):
    rows = query_duckdb(data_dir, "SELECT ip, device_id, product_id FROM raw_events")
    exact_counts = Counter(
        item for row in rows for item in row.items() if item[1] is not None
    )
    heavy_hitters = {
        (row["field"], row["value"]): row
        for row in collect_dicts(quality.approx_heavy_hitters(spark, data_dir))
    }
    assert heavy_hitters.keys() >= {
        item for item, count in exact_counts.items() if count >= len(rows) / 100
    }
    for item, row in heavy_hitters.items():
        assert row["total_rows"] == len(rows)
        assert exact_counts[item] >= len(rows) / 200
        assert row["row_estimate"] == pytest.approx(
            exact_counts[item], abs=len(rows) / 200
        )
