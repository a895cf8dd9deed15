"""IP geolocation and product crawl queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import crawl, geolocation
from clickmart.plans.enrichment import IpLocationStore, ProductCatalog
from clickmart.queries.common import read_document_fields
from clickmart.sources.inputs import read_input
from clickmart.sources.scratch import materialize
from clickmart.sources.warehouse import Warehouse


def _read_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_document_fields(spark, data_dir, *crawl.MENTION_FIELDS)


def _read_crawl_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.parse_fetch_attempts(read_input(spark, data_dir, "page_fetches"))


def extract_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct IP addresses in the documents, including invalid ones."""
    store = IpLocationStore(Warehouse.scratch(spark))
    store.collect_addresses(read_document_fields(spark, data_dir, "ip"))
    return store.addresses.read()


def screen_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each IP in the raw events as valid, missing or unparsable, and count its events."""
    return geolocation.validate_ips(read_input(spark, data_dir, "raw_events"))


def geolocate_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country, region and city of each valid IP address in the documents."""
    store = IpLocationStore(Warehouse.scratch(spark))
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    store.locate(read_document_fields(spark, data_dir, "ip"), ip_ranges)
    return store.locations.read()


def upsert_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert locations from the current geolocation database and report changes per IP address."""
    store = IpLocationStore(Warehouse.scratch(spark))
    store.adopt(read_input(spark, data_dir, "ip_locations"))
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    store.refresh(read_document_fields(spark, data_dir, "ip"), ip_ranges)
    return store.locations.read()


def product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and URL for each document that references a product page."""
    return crawl.product_mentions(_read_product_references(spark, data_dir))


def extract_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one observed URL for each product referenced in the documents."""
    catalog = ProductCatalog(Warehouse.scratch(spark))
    catalog.collect_urls(_read_product_references(spark, data_dir))
    return catalog.urls.read()


def pending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced products that no previous crawl has stored."""
    products = crawl.product_urls(_read_product_references(spark, data_dir))
    return crawl.pending_products(
        products, read_input(spark, data_dir, "product_details")
    )


def candidate_urls(
    spark: SparkSession, data_dir: str, catalog_prefix: str = crawl.CATALOG_PREFIX
) -> DataFrame:
    """Return each product's candidate URLs in fetch priority order."""
    return crawl.candidate_urls(
        crawl.product_urls(_read_product_references(spark, data_dir)), catalog_prefix
    )


def extract_embedded_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product attributes from the script embedded in each successfully fetched page."""
    return crawl.extract_embedded_products(read_input(spark, data_dir, "page_fetches"))


def extract_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product name from each fetched page's script, falling back to its heading."""
    return crawl.extract_product_names(read_input(spark, data_dir, "page_fetches"))


def resolve_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch outcome for each product and crawl round."""
    outcomes = crawl.resolve_attempts(_read_crawl_attempts(spark, data_dir))
    return outcomes.select("product_id", "round", "outcome", "url", "name")


def retry_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products eligible for a crawl retry, with the URL to fetch."""
    return crawl.retry_frontier(
        crawl.resolve_attempts(_read_crawl_attempts(spark, data_dir))
    )


def next_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next crawl requests, covering first attempts and retries."""
    pending = materialize(pending_products(spark, data_dir))
    return crawl.next_requests(
        pending, materialize(_read_crawl_attempts(spark, data_dir))
    )


def crawl_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts and outcomes per crawl round."""
    return crawl.summarize_crawl_rounds(
        crawl.resolve_attempts(_read_crawl_attempts(spark, data_dir))
    )


def crawl_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that returned no product name or malformed product data, with the reason."""
    return crawl.failed_attempts(_read_crawl_attempts(spark, data_dir))


def crawl_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a copy of the product details from the logged responses and return the new rows."""
    catalog = ProductCatalog(Warehouse.scratch(spark))
    catalog.adopt(read_input(spark, data_dir, "product_details"))
    catalog.crawl(
        _read_product_references(spark, data_dir),
        read_input(spark, data_dir, "page_fetches"),
    )
    return catalog.details.read(with_batch=True).where(F.col("batch") > 0).drop("batch")
