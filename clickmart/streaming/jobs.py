"""Entry points that run the streaming jobs on a data folder's input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators.staging import stage_events
from clickmart.plans.sales_fact import SalesFact
from clickmart.sources.inputs import read_input, stream_input
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import ingest, marts


class StreamJobs:
    """Job launcher. Each method starts a query that processes new files in its input table.

    If `every` is a trigger interval, the query runs until stopped. Otherwise it processes the
    available data and stops.
    """

    NAMES = (
        "locations",
        "schema_drift",
        "sales",
        "hourly_activity",
        "customers",
        "sessions",
    )

    def __init__(self, warehouse: Warehouse, data_dir: str, every: str | None = None):
        self.warehouse = warehouse
        self._data_dir = data_dir
        self._every = every

    def locations(self) -> StreamingQuery:
        """Geolocate new IP addresses and append them to `ingest.new_ip_locations`."""
        known_df = self._table("ip_locations")
        ranges_df = self._table("ip_ranges")
        events_df = self._stream("raw_events")
        return ingest.geolocate_new_ips(
            events_df, known_df, ranges_df, self.warehouse, self._every
        )

    def schema_drift(self) -> StreamingQuery:
        """Upsert document counts by field and type into `ingest.field_types`."""
        return ingest.monitor_schema_drift(
            self._stream("event_docs"), self.warehouse, self._every
        )

    def sales(self) -> StreamingQuery:
        """Append new purchases to `marts.fact_sales_lines`."""
        fact = SalesFact.from_inputs(self.warehouse, self._data_dir)
        return marts.append_sales(self._events(), fact, self._every)

    def hourly_activity(self) -> StreamingQuery:
        """Upsert hourly event counts into `marts.hourly_activity`."""
        return marts.count_hourly_activity(self._events(), self.warehouse, self._every)

    def customers(self) -> StreamingQuery:
        """Keep `marts.live_customers` current."""
        return marts.upsert_customers(self._events(), self.warehouse, self._every)

    def sessions(self) -> StreamingQuery:
        """Upsert sessions into `marts.live_sessions`."""
        return marts.track_sessions(self._events(), self.warehouse, every=self._every)

    def _table(self, name: str) -> DataFrame:
        return read_input(self.warehouse.spark, self._data_dir, name)

    def _stream(self, name: str) -> DataFrame:
        return stream_input(self.warehouse.spark, self._data_dir, name)

    def _events(self) -> DataFrame:
        return stage_events(self._stream("raw_events"))
