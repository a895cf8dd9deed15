"""Full and incremental loads of the date-partitioned sales fact table, one row per line item."""

from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.dimensions import deduplicate_locations, deduplicate_products
from clickmart.operators.facts import sales_line_fact
from clickmart.operators.pricing import price_carts
from clickmart.operators.skew import filter_new_rows
from clickmart.operators.staging import stage_products
from clickmart.session import run_concurrently
from clickmart.sources.inputs import read_input
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import BatchTable, Table
from clickmart.sources.warehouse import Warehouse

# The event id comes last so that a day's guest purchases of one best seller can still be split.
_CLUSTERING_COLUMNS = ("event_date", "customer_key", "product_key", "event_id")
_LINES_PER_FILE = 2_000_000


class _Load(NamedTuple):
    lines: DataFrame
    dates: list[date]
    writers: int


def sales_lines_table(warehouse: Warehouse) -> BatchTable:
    """Return the target table of `SalesFact`."""
    return BatchTable(warehouse.marts, "fact_sales_lines", partition_by=["event_date"])


class SalesFact:
    """Maintains the `marts.fact_sales_lines` table.

    Dimension keys come from `deduplicate_products` and `deduplicate_locations`. `rebuild` and
    `merge` take the output of `pricing.purchase_rows`, which may contain duplicates.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rates: DataFrame,
        products: DataFrame,
        locations: DataFrame,
    ):
        self._spark = warehouse.spark
        self._rates = rates
        self._products = products
        self._locations = locations
        self.table = sales_lines_table(warehouse)

    @classmethod
    def from_inputs(cls, warehouse: Warehouse, data_dir: str) -> Self:
        """Create an instance from the current exchange rates and lookup tables in `data_dir`.

        Dimension keys are persisted once in the staging layer so merges do not recompute them.
        """
        rates, details, locations = (
            read_input(warehouse.spark, data_dir, name)
            for name in ("exchange_rates", "product_details", "ip_locations")
        )
        product_keys = deduplicate_products(stage_products(details)).select(
            "product_id", "product_key"
        )
        location_keys = deduplicate_locations(locations).select(
            "ip_address", "location_key"
        )
        write_tasks = [
            partial(Table(warehouse.staging, "product_keys").store, product_keys),
            partial(Table(warehouse.staging, "location_keys").store, location_keys),
        ]
        return cls(warehouse, rates, *run_concurrently(warehouse.spark, write_tasks))

    def rebuild(self, purchases: DataFrame) -> int:
        """Overwrite the fact table with the line items of `purchases` and return the row count."""
        with Scratch(self._spark) as scratch:
            load = self._prepare(purchases, scratch)
            return self.table.replace(_cluster_lines(load.lines, load.writers))

    def merge(self, purchases: DataFrame) -> int:
        """Append the line items of new purchases and return the number of rows inserted.

        Duplicates of an event share its date, so only this load's date partitions are scanned for
        them, and only partitions with new purchases get new files.
        """
        if not self.table.exists():
            return self.rebuild(purchases)
        with Scratch(self._spark) as scratch:
            load = self._prepare(purchases, scratch)
            event_date = F.col("event_date")
            existing = self.table.publish().where(
                event_date.isin(load.dates) | event_date.isNull()
            )
            new_lines = filter_new_rows(load.lines, existing, "event_id")
            return self.table.append(_cluster_lines(new_lines, load.writers))

    def _prepare(self, purchases: DataFrame, scratch: Scratch) -> _Load:
        """Add prices and dimension keys, then materialize so range sampling reruns no joins."""
        priced_carts = price_carts(purchases.distinct(), self._rates)
        fact_lines = sales_line_fact(priced_carts, self._products, self._locations)
        lines, row_count, dates = scratch.save_measured(
            fact_lines, F.count("*"), F.collect_set("event_date")
        )
        min_partitions = min(len(dates), self._spark.sparkContext.defaultParallelism)
        return _Load(
            lines, dates, writers=max(min_partitions, row_count // _LINES_PER_FILE + 1)
        )


def _cluster_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Split lines into balanced, sorted range partitions so high-volume dates get more files."""
    return lines.repartitionByRange(
        num_partitions, *_CLUSTERING_COLUMNS
    ).sortWithinPartitions(*_CLUSTERING_COLUMNS)
