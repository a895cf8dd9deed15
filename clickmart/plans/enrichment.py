"""Event enrichment with IP geolocation and crawled product details."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators import crawl, geolocation
from clickmart.operators.monitoring import compute_checksum
from clickmart.operators.skew import join_lookup
from clickmart.session import run_concurrently
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import BatchTable, Table
from clickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Composite key of a request. `fetch_id` alone is not unique, as each log restarts its numbering.
_REQUEST_COLUMNS = ("fetch_id", "product_id", "round", "url")


@dataclass(frozen=True)
class LocationReport:
    """Counts of distinct IP addresses that received a location row or were rejected as invalid."""

    located: int
    rejected: int


@dataclass(frozen=True)
class CrawlReport:
    """Counts of pending products, found products and newly logged failures for one crawl run."""

    pending: int
    found: int
    failed_attempts: int


class IpLocationStore:
    """Manages the `ingest.unique_ips` and `ingest.ip_locations` tables."""

    def __init__(self, warehouse: Warehouse):
        self.addresses = Table(warehouse.ingest, "unique_ips")
        self.locations = BatchTable(warehouse.ingest, "ip_locations")

    def collect_addresses(self, events: DataFrame) -> int:
        """Overwrite `unique_ips` with the distinct `ip` values in the events."""
        return self.addresses.replace(geolocation.get_distinct_ips(events))

    def locate(self, events: DataFrame, ip_ranges: DataFrame) -> LocationReport:
        """Geolocate the events' IP addresses and overwrite `ip_locations` with the result."""
        ip_count = self.collect_addresses(events)
        located_count = self.locations.replace(
            geolocation.locate(self.addresses.read(), ip_ranges)
        )
        report = LocationReport(located_count, ip_count - located_count)
        log.info("%s", report)
        return report

    def adopt(self, seed_locations: DataFrame) -> None:
        """Seed `ip_locations` from previous lookups, deduplicated by IP, unless it already exists."""
        locations = geolocation.deduplicate_ip_locations(seed_locations).drop(
            "place_count"
        )
        self.locations.append(locations, batch=0)

    def refresh(self, events: DataFrame, ip_ranges: DataFrame) -> int:
        """Upsert locations for the events' IPs, keep all other rows, and return the row count.

        The `action` column records how this run affected each row. The previous table version stays
        readable until the new one is complete.
        """
        updates = geolocation.locate(geolocation.get_distinct_ips(events), ip_ranges)
        existing = (
            self.locations.read()
            if self.locations.exists()
            else updates.where(F.lit(False))
        )
        return self.locations.replace(geolocation.merge_locations(existing, updates))


class ProductCatalog:
    """Manages `product_urls`, `product_details`, `crawl_attempts` and `crawl_failures` in `ingest`.

    `crawl_attempts` stores the parsed result of each response, so that no page is parsed twice.
    """

    def __init__(
        self, warehouse: Warehouse, catalog_prefix: str = crawl.CATALOG_PREFIX
    ):
        self._spark = warehouse.spark
        self._catalog_prefix = catalog_prefix
        self.urls = Table(warehouse.ingest, "product_urls")
        self.details = BatchTable(warehouse.ingest, "product_details")
        self.attempts = BatchTable(warehouse.ingest, "crawl_attempts")
        self.failures = BatchTable(warehouse.ingest, "crawl_failures")

    def collect_urls(self, events: DataFrame) -> int:
        """Overwrite `product_urls` with the products referenced in the events."""
        return self.urls.replace(crawl.product_urls(events))

    def adopt(self, seed_details: DataFrame) -> None:
        """Seed the first batch of `product_details` from previous crawls, unless it already matches.

        Changed seed data overwrites the whole table, and the next crawl appends its products again.
        """
        if batches := self.details.batches():
            first_batch = self.details.read(with_batch=True).where(
                F.col("batch") == batches[0]
            )
            if compute_checksum(first_batch.drop("batch")) == compute_checksum(
                seed_details
            ):
                return
        self.details.replace(seed_details)

    def pending(self) -> DataFrame:
        """Return the products in `product_urls` that have no details yet."""
        urls = self.urls.read()
        return (
            crawl.pending_products(urls, self.details.read())
            if self.details.exists()
            else urls
        )

    def next_requests(self, fetches: DataFrame) -> DataFrame:
        """Ingest any new responses and return the next requests for the fetcher."""
        self.read_responses(fetches)
        return crawl.next_requests(
            self.pending(), self.attempts.read(), self._catalog_prefix
        )

    def read_responses(self, fetches: DataFrame) -> int:
        """Parse and store responses not processed by a previous run, and return their count."""
        if self.attempts.exists():
            request_key = F.struct(*_REQUEST_COLUMNS).alias("request")
            with Scratch(self._spark) as scratch:
                new_keys, new_count, min_fetch_id = scratch.save_measured(
                    fetches.select(request_key).subtract(
                        self.attempts.read().select(request_key)
                    ),
                    F.count("*"),
                    F.min("request.fetch_id"),
                )
                if not new_count:
                    return 0
                recent = fetches.where(F.col("fetch_id") >= min_fetch_id).withColumn(
                    "request", request_key
                )
                unprocessed = recent.join(new_keys, "request", "left_semi").drop(
                    "request"
                )
                return self.attempts.append(crawl.parse_fetch_attempts(unprocessed))
        return self.attempts.append(crawl.parse_fetch_attempts(fetches))

    def crawl(self, events: DataFrame, fetches: DataFrame) -> CrawlReport:
        """Append new products that are referenced in the events and found in the responses."""
        steps = [
            partial(self.collect_urls, events),
            partial(self.read_responses, fetches),
        ]
        run_concurrently(self._spark, steps)
        return self.add_found_products()

    def add_found_products(self) -> CrawlReport:
        """Append the pending products found in the stored attempts, and log the failures."""
        pending_ids = self.pending().select("product_id")
        with Scratch(self._spark) as scratch:
            pending, pending_count = scratch.save_measured(pending_ids, F.count("*"))
            attempts = scratch.save(
                join_lookup(
                    self.attempts.read(), pending, "product_id", how="left_semi"
                )
            )
            failures = crawl.failed_attempts(attempts)
            if self.failures.exists():
                failures = join_lookup(
                    failures, self.failures.read(), *_REQUEST_COLUMNS, how="left_anti"
                )
            # Write failures first, because a restart skips products that are already stored.
            failure_count = self.failures.append(failures)
            outcomes = crawl.resolve_attempts(attempts, self._catalog_prefix)
            found_count = self.details.append(crawl.found_products(outcomes))
        report = CrawlReport(pending_count, found_count, failure_count)
        log.info("%s", report)
        return report
