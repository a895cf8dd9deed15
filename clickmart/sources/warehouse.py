"""Storage layout and catalog namespaces for the warehouse tables."""

import re
from typing import Self

from pyspark.sql import SparkSession

from clickmart.sources.files import Folder
from clickmart.sources.scratch import Scratch
from clickmart.sources.tables import Namespace


class Warehouse:
    """A root folder with four namespaces, each created on first write.

    - `ingest`: imported documents and their enrichment data
    - `raw`: data loaded from files, unmodified
    - `staging`: raw tables with warehouse column names
    - `marts`: dimensions, facts and aggregates

    Jobs that both export and load stage their files in the `landing` folder under the same root.
    `prefix` is prepended to the database names so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"a database prefix has only letters, digits and '_': {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).path
        self.landing = f"{self.root}/landing"
        self.ingest, self.raw, self.staging, self.marts = (
            Namespace(spark, prefix + layer, f"{self.root}/{layer}")
            for layer in ("ingest", "raw", "staging", "marts")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint folder, for one-off runs."""
        folder = Scratch(spark)
        return cls(spark, folder.path, prefix=f"{folder.name}_")
