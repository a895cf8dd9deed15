"""Test identity resolution against union-find, and PageRank against plain Python power iteration."""

import random
from collections import Counter, defaultdict

from clickmart import kinds
from clickmart.operators import graphs
from clickmart.queries import behaviour
from tests.support import (
    assert_same_rows,
    make_raw_event,
    make_staged_events,
    read_table_rows,
)


def expected_visitors(rows):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for row in (row for row in rows if row["device_id"]):
        device = find_root(("device", row["device_id"]))
        if row["user_id_db"]:
            parent[find_root(("customer", row["user_id_db"]))] = device
    components = defaultdict(list)
    for node in parent:
        components[find_root(node)].append(node)
    for members in components.values():
        devices = [node_id for node_type, node_id in members if node_type == "device"]
        for device in devices:
            yield device, min(devices), len(devices), len(members) - len(devices)


def test_visitor_identities_match_union_find(spark, data_dir):
    expected = expected_visitors(read_table_rows(data_dir, "raw_events"))
    assert_same_rows(behaviour.visitor_identities(spark, data_dir), expected)


def test_chain_and_star_graphs_each_resolve_to_one_visitor(spark):
    chain = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        (device, index + offset)
        for index, device in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(device, "hub") for device in range(500)]
    rows = [
        make_raw_event(
            f"e{n}", None, None, device_id=str(device), user_id_db=str(customer)
        )
        for n, (device, customer) in enumerate(edges)
    ]
    assert_same_rows(
        graphs.resolve_visitor_identities(make_staged_events(spark, rows)),
        expected_visitors(rows),
    )


def test_click_graph_pagerank_matches_power_iteration(spark, data_dir):
    events = {
        row["_id"]: row for row in read_table_rows(data_dir, "raw_events")
    }.values()
    clicks = [
        (event["viewing_product_id"], event["recommendation_product_id"])
        for event in events
        if event["collection"]
        in (kinds.RECOMMENDATION_CLICK, kinds.RECOMMENDATION_LIST_CLICK)
    ]
    edges = [
        (source, target)
        for source, target in clicks
        if source and target and source != target
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    products = out_degree.keys() | in_degree.keys()

    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(
            scores[product] for product in products if not out_degree[product]
        )
        contribs = dict.fromkeys(products, dangling_mass / len(products))
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {
            product: 0.15 / len(products) + 0.85 * contribs[product]
            for product in products
        }

    expected = [
        (product, in_degree[product], out_degree[product], scores[product])
        for product in products
    ]
    assert_same_rows(behaviour.recommendation_graph_rank(spark, data_dir), expected)
