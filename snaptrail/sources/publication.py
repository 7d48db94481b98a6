"""Versioned sets of Parquet tables that are published atomically.

Overwriting a folder leaves readers with missing or partial data if the job fails. Instead, each
version is written to its own folder and committed with a marker file. Readers use the latest
committed version. Earlier versions are immutable; expiring them is left to a retention job.

    <path>/<number>-<attempt>/<table>/part-*.parquet
    <path>/_complete/<number>-<attempt>
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaptrail.session import run_concurrently
from snaptrail.sources import filesystem, scratch
from snaptrail.sources.frames import create_literal_df


@dataclass(frozen=True)
class DatasetVersion:
    """One version of a dataset: a folder of tables that are committed together."""

    spark: SparkSession
    number: int
    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}"

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.location(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.partitionBy(*partition_by).parquet(self.location(table))
        # Parquet alone preserves neither partition column types nor the schema of an empty table.
        folders = (
            filesystem.list_names(self.spark, self.location(table))
            if partition_by
            else []
        )
        metadata = {
            "schema": df.schema.jsonValue(),
            "partitions": [name for name in folders if "=" in name],
        }
        filesystem.write_text(
            self.spark, self._description_file(table), json.dumps(metadata)
        )
        return self.read(table)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent tables concurrently."""

        def write_table(table: str) -> None:
            with scratch.scope():
                self.write(table, builders[table]())

        run_concurrently(self.spark, write_table, builders)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._description(table)["schema"])

    def partitions(self, table: str) -> list[str]:
        """Return the top-level partition folders recorded at write time, whether or not they still exist."""
        return self._description(table)["partitions"]

    def read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(table))
            .select(*schema.names)
        )

    def _description(self, table: str) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, self._description_file(table))
        )

    def _description_file(self, table: str) -> str:
        return f"{self.location(table)}/_table.json"


def read_across_versions(
    versions: Sequence[DatasetVersion], table: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read a table from several versions in one scan, optionally limited to the given partitions.

    Partition column values are not recovered. The read fails if a recorded partition is missing.
    """
    spark = versions[-1].spark
    schema = versions[-1].schema(table)
    paths = [
        f"{version.location(table)}/{folder}"
        for version in versions
        for folder in (
            sorted({*partitions} & {*version.partitions(table)}) if partitions else [""]
        )
    ]
    if not paths:
        return create_literal_df(
            spark, {field.name: field.dataType.simpleString() for field in schema}
        )
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    )


@dataclass(frozen=True)
class VersionedDataset:
    """A series of dataset versions under one path. Assumes a single writer."""

    spark: SparkSession
    path: str

    def editions(self) -> list[DatasetVersion]:
        """Return the committed versions, oldest first."""
        names = filesystem.list_names(self.spark, f"{self.path}/_complete")
        return [
            DatasetVersion(self.spark, int(name.split("-")[0]), f"{self.path}/{name}")
            for name in names
        ]

    def latest(self) -> DatasetVersion:
        versions = self.editions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return versions[-1]

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.latest().read(table)

    def next_number(self) -> int:
        versions = self.editions()
        return versions[-1].number + 1 if versions else 0

    @contextmanager
    def new_edition(self, number: int | None = None) -> Iterator[DatasetVersion]:
        """Yield an empty version and commit it as the latest if the block exits without an error."""
        number = self.next_number() if number is None else number
        name = f"{number:010d}-{uuid4().hex}"
        yield DatasetVersion(self.spark, number, f"{self.path}/{name}")
        filesystem.write_text(self.spark, f"{self.path}/_complete/{name}", "")
