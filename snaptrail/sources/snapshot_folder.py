"""Access the folder where a source delivers its snapshots.

A snapshot is a single Parquet file, or a folder of part files whose rows are ordered by file
name. Only snapshot names are listed in Python; part files and rows are processed in Spark.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    create_map,
    expr,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.errors import LoadError, SchemaMismatch
from snaptrail.feed import Feed, to_ddl
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.admission import filter_parquet_files
from snaptrail.operators.ordering import sort_rows
from snaptrail.operators.skew import skew_safe_join, shuffle_partitions
from snaptrail.session import SMALL_DICTIONARY_OPTIONS
from snaptrail.sources import filesystem, part_files, scratch
from snaptrail.sources.drop_folders import relative_file_path
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.task_files import list_files

log = logging.getLogger(__name__)

# Spark pads part numbers to five digits; beyond that, file name order would no longer match row order.
MAX_PARTS = 100_000


@dataclass(frozen=True)
class SnapshotFolder:
    """Discovers, fingerprints, reads and writes the snapshots of one feed."""

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS

    def discover(self) -> dict[str, int]:
        """Map file names to snapshot ids in load order, skipping names without an id."""
        names = [
            {"file_name": name} for name in filesystem.list_names(self.spark, self.path)
        ]
        files = filter_parquet_files(
            create_literal_df(self.spark, {"file_name": "string"}, names), self.feed
        ).collect()
        for file in files:
            if file.snapshot_id is None:
                log.warning(
                    "Ignoring %s: not named like %s",
                    file.file_name,
                    self.feed.file_name(1),
                )
        snapshots = sorted(
            (file.snapshot_id, file.file_name)
            for file in files
            if file.snapshot_id is not None
        )
        return {name: snapshot_id for snapshot_id, name in snapshots}

    def fingerprints(self, names: Sequence[str]) -> dict[str, str]:
        """Compute a content digest for each snapshot, independent of its name and file timestamps.

        For a single file this is the SHA-256 of its bytes; for multiple parts, the SHA-256 of their
        digests in name order. Each file is streamed through one task, regardless of size.
        """
        sorted_digests_sql = (
            "array_join(sort_array(collect_list(struct(part, digest))).digest, ' ')"
        )
        fingerprint = expr(
            f"IF(count(*) = 1, min(digest), sha2({sorted_digests_sql}, 256))"
        )
        parts_df = self._parts(names).withColumn(
            "digest", part_files.sha256(col("path"))
        )
        return dict.fromkeys(names, part_files.NO_BYTES) | dict(
            parts_df.groupBy("file_name").agg(fingerprint).collect()
        )

    def as_delivered(self, names: Sequence[str]) -> DataFrame:
        """Read the named snapshots or part files, merging their schemas instead of enforcing the feed's."""
        return self._reader().option("mergeSchema", "true").parquet(*self._paths(names))

    def read(
        self,
        snapshots: Mapping[str, int],
        override_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the raw rows of the named snapshots, adding snapshot ids and zero-based row numbers.

        One job validates every part file's footer against the feed's schema. To read snapshots with
        a different schema, pass the columns to read and their types as ``override_types``.
        """
        for name in snapshots:
            path = f"{self.path}/{name}"
            if filesystem.is_folder(self.spark, path) and filesystem.exists(
                self.spark, f"{path}/_temporary"
            ):
                raise LoadError(
                    f"{name} is still being written, and its missing rows would count as deleted"
                )
        schema = StructType.fromDDL(to_ddl(override_types or self.feed.source_types))
        footer = part_files.footer(
            col("path"), to_arrow_schema(StructType() if override_types else schema)
        )
        cumulative_window = Window.partitionBy("file_name").orderBy("part")
        id_by_name = create_map(
            *[lit(entry) for pair in snapshots.items() for entry in pair]
        )
        parts = scratch.save(
            self._parts(list(snapshots))
            .select("file_path", "part", "file_name", footer.alias("footer"))
            .withColumn("snapshot_id", id_by_name[col("file_name")].cast("long"))
            .withColumn(
                "first_row_no",
                F.sum("footer.rows").over(cumulative_window) - col("footer.rows"),
            ),
            found=collect_set("file_name"),
            problem=F.min(concat("part", lit(": "), "footer.problem")),
        )
        empty_errors = [
            f"{name} holds no files"
            for name in snapshots
            if name not in parts.measured["found"]
        ]
        if error := parts.measured["problem"] or min(empty_errors, default=None):
            raise SchemaMismatch(error)
        df = self._reader().schema(schema).parquet(*self._paths(snapshots))
        df = df.select(
            "_metadata.file_path", "_metadata.row_index", struct("*").alias("values")
        )
        offsets = parts.narrowed(
            parts.frame.select("file_path", "snapshot_id", "first_row_no")
        )
        joined_df = skew_safe_join(df, offsets, ["file_path"], "inner")
        return joined_df.selectExpr(
            "snapshot_id", "first_row_no + row_index AS row_no", "values.*"
        )

    def write(self, snapshot_id: int, df: DataFrame, sort_cols: Sequence[str]) -> str:
        """Write a sorted snapshot to a temporary path, rename it once complete, and return its name."""
        name = self.feed.file_name(snapshot_id)
        target_path = f"{self.path}/{name}"
        temp_path = f"{self.path}/_unfinished-{uuid4().hex}"
        if filesystem.exists(self.spark, target_path):
            raise FileExistsError(target_path)
        if shuffle_partitions(self.spark) > MAX_PARTS:
            sorted_df = df.repartitionByRange(
                MAX_PARTS, *sort_cols
            ).sortWithinPartitions(*sort_cols)
        else:
            sorted_df = sort_rows(df, sort_cols)
        sorted_df.select(*self.feed.source_types).write.options(
            **SMALL_DICTIONARY_OPTIONS
        ).parquet(temp_path)
        filesystem.rename(self.spark, temp_path, target_path)
        return name

    def _parts(self, names: Sequence[str]) -> DataFrame:
        """List each ``part`` with its ``path``, its snapshot's ``file_name`` and the ``file_path`` a scan reports.

        Scans skip zero-byte files, so those are listed separately to keep them from being silently ignored.
        """
        scanned_df = (
            self._reader()
            .format("binaryFile")
            .load(self._paths(names))
            .select("_metadata.file_path")
        )
        zero_byte_df = (
            list_files(self.spark, self.path, names)
            .where("length = 0")
            .selectExpr("NULL", "file")
        )
        parts_df = scanned_df.withColumn(
            "part", relative_file_path(self.spark, self.path)
        ).union(zero_byte_df)
        path = concat(lit(f"{filesystem.qualify_path(self.spark, self.path)}/"), "part")
        return parts_df.withColumns(
            {"path": path, "file_name": substring_index("part", "/", 1)}
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", "true")

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in names]
