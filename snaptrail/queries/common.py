"""Shared I/O helpers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.feed import Feed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import temporal
from snaptrail.sources import scratch
from snaptrail.sources.frames import read_table
from snaptrail.sources.publication import VersionedDataset
from snaptrail.sources.store import Store


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movements")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movement_history")


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.current(read_history(spark, data_dir), MOVEMENTS)


def new_store(spark: SparkSession, feed: Feed = MOVEMENTS) -> Store:
    """Create an empty store in the session's shared scratch directory."""
    return Store(spark, scratch.new_scratch_path(spark, "store"), feed)


def new_output(spark: SparkSession) -> VersionedDataset:
    """Create an empty versioned dataset in the session's shared scratch directory."""
    return VersionedDataset(spark, scratch.new_scratch_path(spark, "output"))
