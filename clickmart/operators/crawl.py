"""DataFrame transformations that plan product crawl requests and process the responses.

A separate fetcher downloads the pages. It consumes `next_requests` until none are left, and logs
every response as a row of `page_fetches`. A null product id is treated as one product throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart import kinds
from clickmart.functions import json_text
from clickmart.functions.columns import has_text
from clickmart.functions.pages import first_heading, extract_script_object
from clickmart.operators.skew import join_lookup
from clickmart.schemas import PRODUCT_ATTRIBUTES

CATALOG_PREFIX = "https://shop.example/catalog/"
MAX_ROUNDS = 3

# The event fields that `product_urls` reads.
MENTION_FIELDS = (
    "_id",
    "collection",
    "product_id",
    "current_url",
    "viewing_product_id",
    "referrer_url",
)

# Event kinds emitted from a product page.
_PRODUCT_PAGE_KINDS = (
    kinds.PRODUCT_VIEW,
    kinds.OPTION_SELECTION,
    kinds.QUALITY_SELECTION,
    kinds.CART_ADD,
    kinds.RECOMMENDATION_VISIBLE,
    kinds.RECOMMENDATION_NOTICED,
)

# The script variable that holds a page's product data. Also used as the extraction method name.
_METHOD_EMBEDDED = "react_data"
_METHOD_HEADING = "h1"
_EMBEDDED_FIELDS = ("product_id", "name", *PRODUCT_ATTRIBUTES)

_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429
_OUTCOME_NOT_FOUND = "failed_404"
_OUTCOME_ALL_FAILED = "failed_all"


def product_mentions(events: DataFrame) -> DataFrame:
    """Return `event_id`, `product_id` and `url` for each event that references a product page."""
    # Recommendation list clicks occur one page after the product page, so they use the referrer.
    is_list_click = F.col("collection") == kinds.RECOMMENDATION_LIST_CLICK

    def select_source_column(list_column: str, page_column: str) -> Column:
        return F.when(is_list_click, F.col(list_column)).otherwise(F.col(page_column))

    return events.where(
        F.col("collection").isin(*_PRODUCT_PAGE_KINDS, kinds.RECOMMENDATION_LIST_CLICK)
    ).select(
        F.col("_id").alias("event_id"),
        select_source_column("viewing_product_id", "product_id").alias("product_id"),
        select_source_column("referrer_url", "current_url").alias("url"),
    )


def product_urls(events: DataFrame) -> DataFrame:
    """Return one URL per referenced product, taken from its lowest event id for determinism."""
    first_url = F.min_by("url", "event_id").alias("url")
    return product_mentions(events).groupBy("product_id").agg(first_url)


def pending_products(products: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the products that have no row in `processed` yet."""
    return join_lookup(
        products,
        processed.select("product_id").distinct(),
        "product_id",
        how="left_anti",
    )


def candidate_urls(
    products: DataFrame, catalog_prefix: str = CATALOG_PREFIX
) -> DataFrame:
    """Return each product's URLs to try: the catalog URL at priority 0, then the observed URL."""
    urls = F.array(F.concat(F.lit(catalog_prefix), "product_id"), "url")
    passthrough_columns = [name for name in products.columns if name != "url"]
    candidates = products.select(
        *passthrough_columns, F.posexplode(urls).alias("priority", "url")
    )
    return candidates.where(has_text("url"))


def _with_embedded_fields(fetches: DataFrame) -> DataFrame:
    """Add `embedded`: the page's `_EMBEDDED_FIELDS` as an array of strings, or NULL."""
    literal = F.col("literal")
    record = F.col("record")
    schema = json_text.projection_schema(*_EMBEDDED_FIELDS)
    values = F.transform(
        F.array(*[record[key] for key in schema.names]), json_text.node_text
    )
    return (
        fetches.withColumn(
            "literal", extract_script_object(_html_if_ok(), _METHOD_EMBEDDED)
        )
        .withColumn("node", json_text.to_node(literal))
        .withColumn(
            "record",
            F.explode(F.array(json_text.parse_json_strict(F.col("node"), schema))),
        )
        .withColumn("embedded", F.when(record.isNotNull(), values))
    )


def _html_if_ok() -> Column:
    return F.when(F.col("status") == _HTTP_OK, F.col("html"))


def _get_embedded_field(field: str) -> Column:
    return F.col("embedded")[_EMBEDDED_FIELDS.index(field)]


def extract_embedded_products(fetches: DataFrame) -> DataFrame:
    """Extract product fields as strings from each HTTP 200 page that embeds valid JSON.

    Missing attributes default to ''. The requested id is used only if the JSON has no `product_id`.
    """
    has_id = F.array_contains(F.json_object_keys("literal"), "product_id")
    product_id = F.when(has_id, _get_embedded_field("product_id")).otherwise(
        F.col("product_id")
    )
    return (
        _with_embedded_fields(fetches.where(F.col("status") == _HTTP_OK))
        .where(F.col("record").isNotNull())
        .select(
            "fetch_id",
            product_id.alias("product_id"),
            *[
                _get_embedded_field(field).alias(field)
                for field in ("name", *PRODUCT_ATTRIBUTES)
            ],
        )
    )


def parse_fetch_attempts(fetches: DataFrame) -> DataFrame:
    """Parse each fetched page into a product `name`, an extraction `method` and `attributes`.

    Embedded data provides all attributes. If it has no name, the fallback is the heading, which
    provides only a name. `is_broken` flags embedded data that is not valid JSON. The HTML is
    dropped here so that no downstream step shuffles it.
    """
    has_embedded = has_text(_get_embedded_field("name"))
    heading = F.nullif(F.col("heading"), F.lit(""))
    method = (
        F.when(has_embedded, _METHOD_EMBEDDED)
        .when(heading.isNotNull(), _METHOD_HEADING)
        .otherwise("none")
    )
    attributes = F.struct(
        *[_get_embedded_field(field).alias(field) for field in PRODUCT_ATTRIBUTES]
    )
    return (
        _with_embedded_fields(fetches)
        .withColumn("heading", first_heading(F.when(~has_embedded, _html_if_ok())))
        .select(
            *[name for name in fetches.columns if name != "html"],
            F.when(has_embedded, _get_embedded_field("name"))
            .otherwise(heading)
            .alias("name"),
            method.alias("method"),
            F.when(has_embedded, attributes).alias("attributes"),
            (F.isnotnull("literal") & F.isnull("record")).alias("is_broken"),
        )
    )


def extract_product_names(fetches: DataFrame) -> DataFrame:
    """Return each HTTP 200 page's product name and its `method`: 'react_data', 'h1' or 'none'."""
    return parse_fetch_attempts(fetches.where(F.col("status") == _HTTP_OK)).select(
        "fetch_id", "name", "method"
    )


def resolve_attempts(
    attempts: DataFrame, catalog_prefix: str = CATALOG_PREFIX
) -> DataFrame:
    """Aggregate the output of `parse_fetch_attempts` to one `outcome` per product and crawl round.

    The first attempt with a name yields `<method>_catalog` or `<method>_original`. Otherwise the
    last attempt yields `failed_<status>`, or `failed_exception` if it has no status. The outcome is
    `failed_all`, reported with the catalog URL, if that last attempt is inconclusive: a page
    without a name, a rate limit, or a repeat request for the catalog URL.
    """
    attempt = F.struct("priority", "url", "status", "name", "method", "attributes")
    sort_key = F.struct("priority", "fetch_id")
    first_success = F.min_by(attempt, F.when(F.col("name").isNotNull(), sort_key))
    resolved = (
        attempts.groupBy("product_id", "round")
        .agg(
            F.count("*").alias("attempts"),
            F.coalesce(first_success, F.max_by(attempt, sort_key)).alias("deciding"),
        )
        .select("product_id", "round", "attempts", "deciding.*")
    )

    catalog_url = F.concat(F.lit(catalog_prefix), "product_id")
    is_catalog_url = F.col("url").eqNullSafe(catalog_url)
    is_found = F.col("name").isNotNull()
    is_exhausted = F.col("status").isin(_HTTP_OK, _HTTP_TOO_MANY_REQUESTS) | (
        is_catalog_url & (F.col("priority") > 0)
    )
    reason = F.coalesce(F.col("status").cast("string"), F.lit("exception"))
    outcome = (
        F.when(
            is_found,
            F.concat(
                "method", F.when(is_catalog_url, "_catalog").otherwise("_original")
            ),
        )
        .when(is_exhausted, _OUTCOME_ALL_FAILED)
        .otherwise(F.concat(F.lit("failed_"), reason))
    )
    url = F.coalesce(F.when(~is_found & is_exhausted, catalog_url), "url")
    return resolved.withColumns({"outcome": outcome, "url": url}).drop(
        "priority", "status"
    )


def _is_terminal_outcome() -> Column:
    return F.col("name").isNotNull() | (F.col("outcome") == _OUTCOME_NOT_FOUND)


def retry_frontier(outcomes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Return the products and URLs to retry: those with rounds left and no success or 404."""
    latest = outcomes.groupBy("product_id").agg(
        F.bool_or(_is_terminal_outcome()).alias("settled"),
        F.max(F.struct("round", "url", "outcome")).alias("last"),
    )
    return latest.where(~F.col("settled") & (F.col("last.round") < max_rounds)).select(
        "product_id",
        (F.col("last.round") + 1).alias("next_round"),
        "last.url",
        F.col("last.outcome").alias("last_outcome"),
    )


def next_requests(
    pending: DataFrame, attempts: DataFrame, catalog_prefix: str = CATALOG_PREFIX
) -> DataFrame:
    """Return the fetcher's next requests for the pending products: first attempts and retries."""
    first_attempts = pending_products(pending, attempts).select(
        "product_id", F.lit(1), "url"
    )
    frontier = retry_frontier(resolve_attempts(attempts, catalog_prefix))
    retries = join_lookup(
        frontier.drop("last_outcome"), pending, "product_id", how="left_semi"
    )
    products_to_fetch = first_attempts.union(retries).toDF("product_id", "round", "url")
    return candidate_urls(products_to_fetch, catalog_prefix)


def found_products(outcomes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Return a `product_details` row for each successfully crawled product.

    A product's crawl ends at the first round with a success, a 404 or no attempts, so a success
    counts only if every earlier round ended in a retryable failure.
    """
    result = F.struct("round", "outcome", "url", "name", "attributes")
    crawls = (
        outcomes.where(F.col("round") <= max_rounds)
        .groupBy("product_id")
        .agg(
            F.min_by(result, F.when(_is_terminal_outcome(), F.col("round"))).alias(
                "end"
            ),
            F.collect_list("round").alias("tried"),
        )
    )
    skipped_rounds = F.array_except(F.sequence(F.lit(1), "end.round"), "tried")
    return crawls.where(
        F.col("end.name").isNotNull() & (F.size(skipped_rounds) == 0)
    ).select(
        "product_id",
        F.col("end.name").alias("product_name"),
        *[
            F.coalesce(f"end.attributes.{name}", F.lit("")).alias(name)
            for name in PRODUCT_ATTRIBUTES
        ],
        F.col("end.url").alias("catalog_url"),
        F.format_string("round%d_%s", "end.round", "end.outcome").alias("source"),
    )


def failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the crawl error log: attempts with no name or with invalid JSON, and the reason."""
    status = F.col("status")
    reason = (
        F.when(status.isNull(), F.concat_ws(": ", F.lit("no response"), "error"))
        .when(F.col("is_broken"), "embedded product data is not valid JSON")
        .when(status == _HTTP_OK, "page without a product name")
        .otherwise(F.format_string("HTTP %d", status))
    )
    return attempts.where(F.col("name").isNull() | F.col("is_broken")).select(
        "fetch_id", "product_id", "round", "url", reason.alias("reason")
    )


def summarize_crawl_rounds(outcomes: DataFrame) -> DataFrame:
    """Count the products that were found, were not found or still fail in each crawl round."""
    return outcomes.groupBy("round").agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("products"),
        F.count_if(F.col("method") == _METHOD_EMBEDDED).alias("found_embedded"),
        F.count_if(F.col("method") == _METHOD_HEADING).alias("found_heading"),
        F.count_if(F.col("outcome") == _OUTCOME_NOT_FOUND).alias("not_found"),
        F.count_if(~_is_terminal_outcome()).alias("still_failing"),
    )
