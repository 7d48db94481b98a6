"""Helpers for reading, creating and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.feed import to_ddl


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, inferring its schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, types: Mapping[str, str], rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small, possibly empty, DataFrame of control data. Missing values become null.

    Converting through Arrow embeds the rows in the plan, so no Python worker is needed to read
    them and the optimizer can prune an empty DataFrame.
    """
    schema = StructType.fromDDL(to_ddl(types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def repartition_small_scan(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a file scan only if it has too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *by)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
