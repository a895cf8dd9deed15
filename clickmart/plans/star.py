"""Build the star schema: five staging models, six dimensions and the sales fact table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickmart.functions.times import DAY, time_bucket
from clickmart.operators import dimensions, facts, monitoring, staging
from clickmart.session import run_concurrently
from clickmart.sources.tables import Table
from clickmart.sources.warehouse import Warehouse

STAGING_MODELS = (
    "stg_events",
    "stg_events__options",
    "stg_events__cart_products",
    "stg_locations",
    "stg_products",
)
DIMENSION_KEYS = {
    "dim_customers": "customer_key",
    "dim_date": "date_key",
    "dim_devices": "device_key",
    "dim_locations": "location_key",
    "dim_options": "option_key",
    "dim_products": "product_key",
}
FACT_TABLE = "fact_sales_order"
FACT_KEYS = ("event_id", "date_key", "customer_key", "product_key", "location_key")


@dataclass(frozen=True)
class RawTables:
    """Catalog names of the star schema's three source tables, since views reference by name."""

    events: str
    ip_locations: str
    product_details: str


def build_dimension_models(
    events: DataFrame, locations: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the six dimensions from the staged events, locations and products."""
    return {
        "dim_customers": dimensions.dim_customers(events),
        "dim_date": dimensions.dim_date(events),
        "dim_devices": dimensions.dim_devices(events),
        "dim_locations": dimensions.dim_locations(locations),
        "dim_options": dimensions.dim_options(staging.event_options(events)),
        "dim_products": dimensions.dim_products(products),
    }


def build_fact_model(
    events: DataFrame, rates: DataFrame, dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the sales fact from the staged events and the output of `build_dimension_models`."""
    return facts.sales_order_fact(
        events,
        rates,
        dims["dim_customers"],
        dims["dim_products"],
        dims["dim_locations"],
    )


def build_star(warehouse: Warehouse, raw: RawTables, rates: DataFrame) -> None:
    """Publish all twelve models. Each is fully refreshed, so a rerun recovers an interrupted run.

    Staged events are materialized once for all marts; the other staging models are views.
    """
    events = Table(warehouse.staging, "stg_events")
    event_days = _store_events(
        events, staging.stage_events(warehouse.spark.table(raw.events))
    )
    _stage_view(
        warehouse, "stg_events__options", staging.EVENT_OPTIONS_VIEW, events.name
    )
    _stage_view(
        warehouse, "stg_events__cart_products", staging.CART_LINES_VIEW, events.name
    )
    Table(warehouse.marts, "dim_date").replace(dimensions.dim_date(event_days))
    remaining_dims = [name for name in DIMENSION_KEYS if name != "dim_date"]
    _build_marts(
        warehouse, raw.ip_locations, raw.product_details, rates, remaining_dims
    )


def rebuild_lookup_models(
    warehouse: Warehouse, ip_locations: str, product_details: str, rates: DataFrame
) -> None:
    """Rebuild the two views, two dimensions and fact table downstream of the raw lookup tables."""
    _build_marts(
        warehouse,
        ip_locations,
        product_details,
        rates,
        ["dim_locations", "dim_products"],
    )


def _store_events(table: Table, events: DataFrame) -> DataFrame:
    """Overwrite the table and return the start of each UTC day with events as `event_at`.

    Days are collected during the write. Their count is bounded by the date range, not event volume.
    """
    observation = Observation()
    table.replace(
        events.observe(
            observation, F.collect_set(time_bucket("event_at", DAY)).alias("days")
        )
    )
    days = pa.table({"day": pa.array(observation.get["days"], pa.int64())})
    day_start = F.timestamp_seconds(F.col("day") * DAY)
    return events.sparkSession.createDataFrame(days).select(day_start.alias("event_at"))


def _stage_view(warehouse: Warehouse, name: str, query: str, source: str) -> DataFrame:
    return warehouse.staging.publish_view(name, query.format(source=source))


def _build_marts(
    warehouse: Warehouse,
    ip_locations: str,
    product_details: str,
    rates: DataFrame,
    stale_dims: Iterable[str],
) -> None:
    events = Table(warehouse.staging, "stg_events").read()
    locations = _stage_view(
        warehouse, "stg_locations", staging.LOCATIONS_VIEW, ip_locations
    )
    products = _stage_view(
        warehouse, "stg_products", staging.PRODUCTS_VIEW, product_details
    )
    tables = {name: Table(warehouse.marts, name) for name in DIMENSION_KEYS}
    models = build_dimension_models(events, locations, products)
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].replace, models[name]) for name in stale_dims],
    )
    stored_dims = {name: table.read() for name, table in tables.items()}
    Table(warehouse.marts, FACT_TABLE).replace(
        build_fact_model(events, rates, stored_dims)
    )


def describe_published_models(warehouse: Warehouse) -> DataFrame:
    """Return the layer, materialization (view or table) and row count of each published model."""
    spark = warehouse.spark
    layers = {
        "staging": (warehouse.staging, STAGING_MODELS),
        "marts": (warehouse.marts, (*DIMENSION_KEYS, FACT_TABLE)),
    }
    summaries = []
    for layer, (namespace, models) in layers.items():
        for model in models:
            qualified_name = f"{namespace.name}.{model}"
            is_view = spark.catalog.getTable(qualified_name).tableType == "VIEW"
            summaries.append(
                spark.table(qualified_name).select(
                    F.lit(model).alias("model"),
                    F.lit(layer).alias("layer"),
                    F.lit("view" if is_view else "table").alias("stored_as"),
                    F.count("*").alias("row_count"),
                )
            )
    return reduce(DataFrame.union, summaries)


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the models that `build_star` materialized as tables."""
    marts = {
        name: Table(warehouse.marts, name).read()
        for name in (*DIMENSION_KEYS, FACT_TABLE)
    }
    return {"stg_events": Table(warehouse.staging, "stg_events").read(), **marts}


def check_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run uniqueness and not-null tests on the keys of the staged events, dimensions and fact."""
    primary_keys = {"stg_events": "event_id", **DIMENSION_KEYS}
    return monitoring.run_key_tests(
        models, primary_keys, required={FACT_TABLE: FACT_KEYS}
    )
