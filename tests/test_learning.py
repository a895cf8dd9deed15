"""Test that the ML models outperform their baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.learning import product_types, propensity
from clickmart.learning.recommendations import Recommender
from clickmart.operators import skew
from clickmart.queries import predictions
from clickmart.queries.common import read_events, read_unique_products
from clickmart.queries.common_sql import DEVICE_EVENTS, EVENTS
from clickmart.queries.predictions import CUTOFF
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_raw_event,
    settings,
    query_duckdb,
    make_staged_events,
    task_metrics,
)

CUTOFF_EPOCH_SECONDS = int(CUTOFF.timestamp())


def test_propensity_ranks_future_buyers_higher_without_leakage(spark, large_dir):
    scored = predictions.purchase_propensity(spark, large_dir)
    outcomes_sql = f"""
        SELECT device_id, count(*) FILTER (t < {CUTOFF_EPOCH_SECONDS}) AS past_events,
               count(*) FILTER (collection = 'checkout_success'
                                AND t >= {CUTOFF_EPOCH_SECONDS} AND t < {CUTOFF_EPOCH_SECONDS + 14 * 86400}) > 0 AS bought
        FROM {DEVICE_EVENTS} GROUP BY device_id HAVING past_events > 0"""
    assert_same_rows(scored.drop("score"), query_duckdb(large_dir, outcomes_sql))

    rows = collect_dicts(scored)
    scores, bought = (
        np.array([row[name] for row in rows]) for name in ("score", "bought")
    )
    auc = (np.sign(np.subtract.outer(scores[bought], scores[~bought])).mean() + 1) / 2
    assert auc > 0.7 and 0 <= scores.min() and scores.max() <= 1
    assert propensity.area_under_roc(scored) == pytest.approx(auc, abs=1e-9)

    pre_cutoff_events = read_events(spark, large_dir).where(
        F.unix_seconds("event_at") < CUTOFF_EPOCH_SECONDS
    )
    pre_cutoff_scored = propensity.purchase_propensity(pre_cutoff_events, CUTOFF)
    assert_same_rows(pre_cutoff_scored.drop("bought"), scored.drop("bought"))


def test_propensity_handles_no_positive_labels(spark):
    events = make_staged_events(
        spark,
        [make_raw_event("e", kinds.SEARCH, CUTOFF_EPOCH_SECONDS - 1, device_id="d")],
    )
    assert_same_rows(
        propensity.purchase_propensity(events, CUTOFF), [("d", 1, False, 0.5)]
    )


def test_propensity_handles_perfect_separation(spark):
    def make_event(device, event_type, days_ago):
        return make_raw_event(
            f"{device}{days_ago}",
            event_type,
            CUTOFF_EPOCH_SECONDS - days_ago * 86400,
            device_id=device,
        )

    history = [
        make_event("idle", kinds.SEARCH, 20),
        make_event("keen", kinds.CART_ADD, 20),
    ]
    events = make_staged_events(
        spark, [*history, make_event("keen", kinds.PURCHASE, 5)]
    )
    scores = [
        row["score"]
        for row in collect_dicts(propensity.purchase_propensity(events, CUTOFF))
    ]
    assert len(scores) == 2 and all(0 <= score <= 1 for score in scores)


def test_product_classifier_beats_majority_baseline_without_label_leakage(
    spark, large_dir
):
    inferred = predictions.infer_product_types(spark, large_dir)
    rows = collect_dicts(inferred)
    held_out = [row for row in rows if row["split"] == "test"]
    assert len(held_out) / sum(
        bool(row["known_type"]) for row in rows
    ) == pytest.approx(0.2, 0.15)
    accuracy = np.mean([row["known_type"] == row["predicted_type"] for row in held_out])
    majority_baseline = max(
        Counter(row["known_type"] for row in held_out).values()
    ) / len(held_out)
    assert accuracy > majority_baseline + 0.3
    assert product_types.held_out_accuracy(inferred) == pytest.approx(accuracy)

    is_held_out = F.col("product_id").isin([row["product_id"] for row in held_out])
    relabelled = read_unique_products(spark, large_dir).withColumns(
        {
            "product_type": F.when(is_held_out, "secret").otherwise(
                F.col("product_type")
            ),
            "product_name": F.upper("product_name"),
        }
    )
    columns = ["product_id", "split", "predicted_type"]
    relabelled_predictions = product_types.infer_product_types(relabelled)
    assert_same_rows(relabelled_predictions.select(columns), inferred.select(columns))


@pytest.mark.parametrize("known_type, predicted", [("ring", "ring"), ("", None)])
def test_product_classifier_handles_single_class_or_no_labels(
    spark, known_type, predicted
):
    products = spark.range(9).selectExpr(
        "string(id) AS product_id",
        "'42' AS product_name",
        f"'{known_type}' AS product_type",
    )
    inferred = product_types.infer_product_types(products)
    assert_same_rows(inferred.select("predicted_type"), [(predicted,)] * 9)


def test_product_classifier_learns_from_rare_tokens(spark):
    make_token_sql = "translate(string({}), '0123456789', 'abcdefghij')".format
    common = make_token_sql("id % 70000")
    rare = make_token_sql("id div 5")
    products = spark.range(420_500).selectExpr(
        "string(id) AS product_id",
        f"if(id < 420000, repeat(concat({common}, ' '), 2), concat('z', {rare})) AS product_name",
        "if(id < 420000, string(id % 2), string(id div 5 % 2)) AS product_type",
    )
    inferred = product_types.infer_product_types(products).where(
        "product_name LIKE 'z%'"
    )
    assert product_types.held_out_accuracy(inferred) == 1


def split_views_at_cutoff(data_dir):
    before, after = defaultdict(set), defaultdict(set)
    views_sql = f"""SELECT device_id, product_id, t FROM {DEVICE_EVENTS}
                WHERE collection = 'view_product_detail' AND product_id <> ''"""
    for view in query_duckdb(data_dir, views_sql):
        (before if view["t"] < CUTOFF_EPOCH_SECONDS else after)[view["device_id"]].add(
            view["product_id"]
        )
    return dict(before), after


def validate_recommendations(recommended, seen):
    catalog = set().union(*seen.values())
    rows_by_device = {device: [] for device in seen}
    for row in sorted(collect_dicts(recommended), key=lambda row: row["position"]):
        rows_by_device[row["device_id"]].append(row)
    for device, rows in rows_by_device.items():
        candidates = catalog - seen[device]
        assert [row["position"] for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row["product_id"] for row in rows} & candidates) == len(rows)
        assert all(prev["score"] >= curr["score"] for prev, curr in zip(rows, rows[1:]))
    return {
        device: {row["product_id"] for row in rows}
        for device, rows in rows_by_device.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommender = Recommender(read_events(spark, large_dir), CUTOFF)
    recommended = recommender.recommend()
    seen, held_out = split_views_at_cutoff(large_dir)
    model_recs = validate_recommendations(recommended, seen)

    viewer_counts = Counter(
        product for products in seen.values() for product in products
    )
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    eval_devices = [
        device
        for device in seen
        if (held_out[device] - seen[device]) & viewer_counts.keys()
    ]
    baseline_recs = {
        device: [p for p in popular if p not in seen[device]][:10]
        for device in eval_devices
    }
    model_hit_rate, baseline_hit_rate = (
        np.mean(
            [not held_out[device].isdisjoint(recs[device]) for device in eval_devices]
        )
        for recs in (model_recs, baseline_recs)
    )
    assert len(eval_devices) >= 300 and model_hit_rate > baseline_hit_rate
    rates = recommender.hit_rates(recommended)
    reported = (rates.judged_devices, rates.model, rates.most_viewed)
    assert reported == pytest.approx(
        (len(eval_devices), model_hit_rate, baseline_hit_rate)
    )


def test_recommendations_match_brute_force_when_histories_span_partitions(spark):
    rng = random.Random(0)
    catalog = [f"p{number}" for number in range(150)]
    weights = [1 / rank for rank in range(1, 151)]
    sizes = {f"d{number}": rng.randint(1, 6) for number in range(400)} | {"robot": 900}
    histories = {
        device: list(dict.fromkeys(rng.choices(catalog, weights, k=size)))
        for device, size in sizes.items()
    }
    viewer_counts = Counter(chain(*histories.values()))
    transitions = defaultdict(Counter)
    for history in histories.values():
        for source, target in [*pairwise(history), *pairwise(reversed(history))]:
            transitions[source][target] += len(history) ** -0.5
    totals = {source: targets.total() + 2 for source, targets in transitions.items()}

    def score(history, product):
        transition_probs = [
            transitions[source][product] / totals.get(source, 1) for source in history
        ]
        return viewer_counts[product] / viewer_counts.total() + sum(
            transition_probs
        ) / len(history)

    expected = []
    for device, history in histories.items():
        scores = sorted(
            score(history, candidate)
            for candidate in viewer_counts.keys() - set(history)
        )
        expected += [
            (device, *ranked) for ranked in enumerate(scores[:-11:-1], start=1)
        ]
    views = [
        make_raw_event(
            device + product,
            kinds.PRODUCT_VIEW,
            ts,
            device_id=device,
            product_id=product,
        )
        for device, history in histories.items()
        for ts, product in enumerate(history)
    ]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        recommender = Recommender(make_staged_events(spark, views), CUTOFF)
    assert_same_rows(recommender.recommend().drop("product_id"), expected)


def test_candidate_scoring_limits_shuffle_records_per_task(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5000)
    rng = random.Random(0)
    catalog = [f"p{number}" for number in range(600)]
    histories = {f"d{number}": rng.sample(catalog, 20) for number in range(300)}
    views = [
        make_raw_event(
            device + product,
            kinds.PRODUCT_VIEW,
            ts,
            device_id=device,
            product_id=product,
        )
        for device, history in histories.items()
        for ts, product in enumerate(history)
    ]
    single_partition_conf = {"spark.sql.shuffle.partitions": "1"}
    with settings(spark, single_partition_conf), task_metrics(spark, tmp_path) as tasks:
        recommended = Recommender(make_staged_events(spark, views), CUTOFF).recommend()
    validate_recommendations(
        recommended, {device: set(history) for device, history in histories.items()}
    )
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    assert max(records_read + records_written) < 3 * len(views)


@pytest.mark.parametrize("second", [CUTOFF_EPOCH_SECONDS - 1, CUTOFF_EPOCH_SECONDS])
def test_single_view_yields_no_recommendations(spark, second):
    view = make_raw_event(
        "e", kinds.PRODUCT_VIEW, second, device_id="d", product_id="p"
    )
    recommender = Recommender(make_staged_events(spark, [view]), CUTOFF)
    recommended = recommender.recommend()
    assert_same_rows(recommended, [])
    assert recommender.hit_rates(recommended).judged_devices == 0


def test_recommends_all_candidates_for_small_catalog(spark, awkward_dir):
    seen, _ = split_views_at_cutoff(awkward_dir)
    model_recs = validate_recommendations(
        predictions.recommend_products(spark, awkward_dir), seen
    )
    assert 0 < max(map(len, model_recs.values())) < 10


def test_customer_segments_form_compact_clusters(spark, large_dir):
    segmented = predictions.customer_segments(spark, large_dir)
    counts_sql = f"""
        SELECT user_id_db AS customer_id,
               count(*) FILTER (collection = 'view_product_detail') AS views,
               count(*) FILTER (collection = 'select_product_option') AS selections,
               count(*) FILTER (collection = 'add_to_cart_action') AS cart_adds,
               count(*) FILTER (collection = 'checkout_success') AS purchases
        FROM {EVENTS} WHERE user_id_db <> '' GROUP BY user_id_db"""
    assert_same_rows(segmented.drop("segment"), query_duckdb(large_dir, counts_sql))

    matrix = np.array(segmented.drop("customer_id").collect())
    points = np.log1p(matrix[:, :4])
    labels = matrix[:, 4]
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
