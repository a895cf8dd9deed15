"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage and outlives any executor. It also tells the planner its true size,
so that it is broadcast only if it really is small.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickmart.sources.files import Folder

_active_scratches: set["Scratch"] = set()


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickmart-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


class Scratch(Folder):
    """A new, unique directory for intermediate tables, under `parent` or the checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it remains available to the
    DataFrames that read from it until the enclosing `removing_scratch` block exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self.name = f"run_{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent or get_checkpoint_dir(spark)}/{self.name}")
        _active_scratches.add(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)
        _active_scratches.discard(self)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that scans the written files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_measured(self, df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
        """Return the result of `save`, followed by the metric values observed during the write."""
        exprs = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
        observation = Observation()
        saved_df = self.save(
            df.observe(observation, *[exprs[name].alias(name) for name in exprs])
        )
        metric_values = observation.get
        return saved_df, *[metric_values[name] for name in exprs]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch storage so it can be reused without recomputation."""
    return Scratch(df.sparkSession).save(df)


@contextmanager
def removing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this process created within the block.

    Also drop the databases of scratch warehouses, which are named after their directories.
    """
    existing_scratches = set(_active_scratches)
    try:
        yield
    finally:
        for scratch in _active_scratches - existing_scratches:
            for database in spark.catalog.listDatabases(f"{scratch.name}_*"):
                spark.sql(f"DROP DATABASE {database.name} CASCADE")
            scratch.remove()
