"""Test IP geolocation and the product crawl against plain Python reference implementations."""

from collections import Counter

import pytest

from clickmart.operators.crawl import MENTION_FIELDS, extract_product_names
from clickmart.plans.enrichment import (
    IpLocationStore,
    CrawlReport,
    LocationReport,
    ProductCatalog,
)
from clickmart.queries import enrichment as queries
from clickmart.queries.common import read_document_fields
from clickmart.queries.models_sql import UNIQUE_LOCATIONS
from clickmart.sources.inputs import read_input
from tests.plain import documents as plain_documents
from tests.plain import enrichment as plain
from tests.support import (
    PowerCut,
    assert_same_rows,
    with_read_counter,
    collect_dicts,
    fail_before_commit,
    make_df,
    query_duckdb,
    read_table_rows,
)


@pytest.fixture(scope="module")
def documents(data_dir):
    return list(
        plain_documents.documents(read_table_rows(data_dir, "event_docs")).values()
    )


@pytest.fixture(scope="module")
def locations(data_dir, documents):
    return plain.locations(documents, read_table_rows(data_dir, "ip_ranges"))


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_table_rows(data_dir, "page_fetches")


def test_extract_unique_ips_does_not_validate_addresses(spark, data_dir, documents):
    expected = {
        (plain_documents.get_field_text(document, "ip"),) for document in documents
    }
    assert_same_rows(queries.extract_unique_ips(spark, data_dir), expected)


def test_geolocate_ips_matches_valid_ips_to_ranges(spark, data_dir, locations):
    assert_same_rows(queries.geolocate_ips(spark, data_dir), locations)


def test_locate_reports_rejected_ips_and_overwrites_table(
    spark, warehouse, awkward_dir
):
    store = IpLocationStore(warehouse)
    ranges = read_input(spark, awkward_dir, "ip_ranges")
    store.locate(spark.sql("SELECT '1.1.1.1' AS ip"), ranges)
    events = spark.sql(
        "SELECT explode(array('10.1.0.0', '10.1.0.0', '-', '::1', NULL)) AS ip"
    )
    assert store.locate(events, ranges) == LocationReport(located=1, rejected=3)
    assert_same_rows(store.locations.read(), [("10.1.0.0", "XB", "XB", "XB", "XB")])


def test_upsert_merges_into_existing_locations(spark, data_dir, locations):
    stored = query_duckdb(data_dir, UNIQUE_LOCATIONS)
    old = {row["ip_address"]: list(row.values())[1:6] for row in stored}
    new = {row["ip"]: list(row.values()) for row in locations}
    expected = [(*row, "kept") for address, row in old.items() if address not in new]
    for address, row in new.items():
        action = (
            "inserted"
            if address not in old
            else "unchanged" if old[address] == row else None
        )
        expected.append((*row, action or "updated"))
    assert_same_rows(queries.upsert_ip_locations(spark, data_dir), expected)


def test_upsert_is_atomic_and_idempotent(spark, warehouse, awkward_dir, monkeypatch):
    store = IpLocationStore(warehouse)
    ranges = read_input(spark, awkward_dir, "ip_ranges")
    events = read_input(spark, awkward_dir, "raw_events")
    store.adopt(read_input(spark, awkward_dir, "ip_locations"))
    before = collect_dicts(store.locations.read())
    with fail_before_commit(monkeypatch, store.locations), pytest.raises(PowerCut):
        store.refresh(events, ranges)
    assert_same_rows(store.locations.read(), before)

    store.refresh(events, ranges)
    refreshed = store.locations.read().drop("action")
    store.refresh(events, ranges)
    assert_same_rows(store.locations.read().drop("action"), refreshed)
    assert {row["action"] for row in collect_dicts(store.locations.read())} == {
        "unchanged",
        "kept",
    }


def test_product_references(spark, data_dir, documents):
    assert_same_rows(
        queries.product_references(spark, data_dir),
        plain.extract_product_references(documents),
    )


def test_product_url_comes_from_lowest_event_id(spark, data_dir, documents):
    expected = plain.product_urls(documents).items()
    assert_same_rows(queries.extract_product_urls(spark, data_dir), expected)


def test_stored_products_are_not_pending(spark, data_dir, documents):
    stored = {row["product_id"] for row in read_table_rows(data_dir, "product_details")}
    expected = [
        item for item in plain.product_urls(documents).items() if item[0] not in stored
    ]
    assert_same_rows(queries.pending_products(spark, data_dir), expected)


def test_candidate_urls(spark, data_dir, documents):
    urls = plain.product_urls(documents)
    expected = [(product, 0, f"c/{product}") for product in urls if product is not None]
    expected += [(product, 1, url) for product, url in urls.items() if url]
    assert_same_rows(
        queries.candidate_urls(spark, data_dir, catalog_prefix="c/"), expected
    )


def test_extract_embedded_product(spark, data_dir, fetches):
    expected = [
        {"fetch_id": fetch["fetch_id"], **product}
        for fetch in fetches
        if fetch["status"] == 200 and (product := plain.extract_embedded_product(fetch))
    ]
    assert_same_rows(queries.extract_embedded_product(spark, data_dir), expected)


def test_extract_page_names(spark, data_dir, fetches):
    ok_fetches = [fetch for fetch in fetches if fetch["status"] == 200]
    expected = [
        (fetch["fetch_id"], *plain.extract_product_name(fetch)) for fetch in ok_fetches
    ]
    assert_same_rows(queries.extract_page_names(spark, data_dir), expected)


def test_pathological_html_does_not_raise_or_hang(spark):
    # Synthetic pages designed to stress the parser.
    names_by_html = {
        f"<h1>A&#{'7' * 5000};&#{'0' * 5000}66;&#x{'f' * 5000};</h1>": "A�B�",
        "<a " * 300_000: None,
        "<b></b>" * 300_000 + "<h1>Deep</h1>": "Deep",
        f"<h1>Open</h1><script>{'var react_data = {' * 100_000}": "Open",
        '<h1>A<i title="</h1>">B</i><!-- </h1> -->C</h1>D': "ABC",
    }
    rows = [
        {"fetch_id": n, "status": 200, "html": page}
        for n, page in enumerate(names_by_html)
    ]
    actual = extract_product_names(make_df(spark, "page_fetches", rows)).drop("method")
    assert_same_rows(actual, enumerate(names_by_html.values()))


def test_no_page_is_parsed_twice(spark, warehouse, awkward_dir):
    fetches, read_counter = with_read_counter(
        read_input(spark, awkward_dir, "page_fetches"), "html"
    )
    catalog = ProductCatalog(warehouse)
    for fetch_log in (fetches.where("fetch_id < 100"), fetches, fetches):
        catalog.read_responses(fetch_log)
    assert read_counter.value == catalog.attempts.read().count() == fetches.count()


def test_attempts_resolve_to_one_outcome(spark, data_dir, fetches):
    expected = [
        (*key, *result[:3]) for key, result in plain.get_crawl_outcomes(fetches).items()
    ]
    assert_same_rows(queries.resolve_fetches(spark, data_dir), expected)


def expected_crawl_frontier(fetches):
    latest, finished = {}, set()
    by_round = sorted(
        plain.get_crawl_outcomes(fetches).items(), key=lambda item: item[0][1]
    )
    for (product, round_no), (outcome, url, name, _) in by_round:
        latest[product] = (product, round_no + 1, url, outcome)
        if name or outcome == "failed_404" or round_no == 3:
            finished.add(product)
    return [row for product, row in latest.items() if product not in finished]


def test_retry_frontier(spark, data_dir, fetches):
    assert_same_rows(
        queries.retry_frontier(spark, data_dir), expected_crawl_frontier(fetches)
    )


def test_next_requests_include_first_attempts_and_retries(
    spark, data_dir, documents, fetches
):
    stored = {row["product_id"] for row in read_table_rows(data_dir, "product_details")}
    urls = plain.product_urls(documents)
    attempted = {fetch["product_id"] for fetch in fetches}
    pending = urls.keys() - stored
    to_crawl = [(product, 1, urls[product]) for product in pending - attempted]
    to_crawl += [
        row[:3] for row in expected_crawl_frontier(fetches) if row[0] in pending
    ]
    expected = [
        (key, round_no, 0, plain.CATALOG_URL + key)
        for key, round_no, _ in to_crawl
        if key is not None
    ]
    expected += [(key, round_no, 1, url) for key, round_no, url in to_crawl if url]
    assert expected
    assert_same_rows(queries.next_crawl_requests(spark, data_dir), expected)


def test_crawl_run_totals(spark, data_dir, fetches):
    results = plain.get_crawl_outcomes(fetches)
    expected = []
    for round_no, attempts in Counter(fetch["round"] for fetch in fetches).items():
        outcomes = [result[0] for key, result in results.items() if key[1] == round_no]
        counts = [
            sum(outcome.startswith(prefix) for outcome in outcomes)
            for prefix in ("react_data", "h1", "failed_404")
        ]
        expected.append(
            (round_no, attempts, len(outcomes), *counts, len(outcomes) - sum(counts))
        )
    assert_same_rows(queries.crawl_run_totals(spark, data_dir), expected)


def test_failure_log_lists_attempts_with_missing_name_or_invalid_json(
    spark, data_dir, fetches
):
    def has_invalid_json(fetch):
        return plain.extract_product_literal(
            fetch
        ) and not plain.extract_embedded_product(fetch)

    def get_failure_reason(fetch):
        status = fetch["status"]
        if has_invalid_json(fetch):
            return "embedded product data is not valid JSON"
        if status is None:
            return "no response" + (f": {fetch['error']}" if fetch["error"] else "")
        return "page without a product name" if status == 200 else f"HTTP {status}"

    expected = [
        (
            fetch["fetch_id"],
            fetch["product_id"],
            fetch["round"],
            fetch["url"],
            get_failure_reason(fetch),
        )
        for fetch in fetches
        if plain.extract_product_name(fetch)[0] is None or has_invalid_json(fetch)
    ]
    assert_same_rows(queries.crawl_failure_log(spark, data_dir), expected)


def test_crawl_returns_details_for_pending_products(
    spark, data_dir, documents, fetches
):
    expected = plain.build_crawled_products(
        documents, read_table_rows(data_dir, "product_details"), fetches
    )
    assert len({row["source"] for row in expected}) > 4
    assert_same_rows(queries.crawl_product_details(spark, data_dir), expected)


def test_restarted_crawl_does_not_duplicate_products_or_failures(
    spark, warehouse, awkward_dir, monkeypatch
):
    catalog = ProductCatalog(warehouse)
    existing = read_input(spark, awkward_dir, "product_details")
    events = read_document_fields(spark, awkward_dir, *MENTION_FIELDS)
    fetches = read_input(spark, awkward_dir, "page_fetches")
    catalog.adopt(existing)
    with fail_before_commit(monkeypatch, catalog.details), pytest.raises(PowerCut):
        catalog.crawl(events, fetches)
    assert catalog.failures.read().count() > 0

    catalog.adopt(existing)
    report = catalog.crawl(events, fetches)
    assert report.found > 0 and report.failed_attempts == 0
    assert catalog.crawl(events, fetches) == CrawlReport(
        report.pending - report.found, 0, 0
    )
    assert catalog.details.read().count() == existing.count() + report.found
