"""Shared streaming utilities: a Parquet source, helpers to start queries, and an idempotent micro-batch sink."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snaptrail.feed import to_ddl
from snaptrail.operators.skew import (
    BROADCAST_BYTES,
    broadcast_row_limit,
    shuffle_partitions,
)
from snaptrail.session import with_settings
from snaptrail.sources import filesystem
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import (
    DatasetVersion,
    VersionedDataset,
    read_across_versions,
)

# Bounds the number of folders that a reader of a batch table opens.
MAX_PENDING_BATCHES = 64

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = 8


def read_parquet_stream(
    spark: SparkSession, folder: str, types: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(types))
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as "1 minute". If it is None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_aggregation_stream(
    agg_df: DataFrame,
    table: "BatchTable",
    checkpoint: str,
    interval: str | None,
    partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a low-cardinality streaming aggregation and upsert the updated groups into a table.

    Spark opens a state store per shuffle partition and commits each in every batch, so the query
    runs in a separate session with shuffle partitions capped at ``partitions``.
    """
    tuned_df = with_settings(
        agg_df,
        {
            SHUFFLE_PARTITIONS: str(
                min(shuffle_partitions(agg_df.sparkSession), partitions)
            )
        },
    )
    return start(
        tuned_df.writeStream.outputMode("update").foreachBatch(table.apply),
        checkpoint,
        interval,
    )


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read Parquet table that applies each micro-batch exactly once, even if it is replayed.

    With a ``key``, batches are upserted, keeping the row with the highest ``rank``; otherwise they
    are appended. Small batches are written as deltas and merged on read. The table is compacted
    once the deltas reach half the base table's size or their count exceeds ``MAX_PENDING_BATCHES``.
    The base table is partitioned by the ``layout`` columns.
    """

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    key: Sequence[str] = ()
    rank: str | None = None
    layout: Sequence[str] = ()

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self._publication.next_number()

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            # Evaluate the replayed batch anyway, or a stateful query will not commit its state.
            rows.write.format("noop").mode("append").save()
            return
        live_versions = self._live_editions()
        with self._publication.new_edition(batch_id) as version:
            version.write(
                "batch" if live_versions else "merged",
                self._merge(rows),
                () if live_versions else self.layout,
            )
            if live_versions and self._is_due(
                live_versions[0], [*live_versions[1:], version]
            ):
                version.write(
                    "merged", self._read([*live_versions, version]), self.layout
                )

    def read(self) -> DataFrame:
        live_versions = self._live_editions()
        return (
            self._read(live_versions)
            if live_versions
            else create_literal_df(self.spark, self.types)
        )

    @property
    def _publication(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path)

    def _live_editions(self) -> list[DatasetVersion]:
        """Return the latest compacted version and the deltas written after it."""
        versions = self._publication.editions()
        base_index = next(
            (
                index
                for index in reversed(range(len(versions)))
                if versions[index].has("merged")
            ),
            0,
        )
        return versions[base_index:]

    def _is_due(self, base: DatasetVersion, deltas: list[DatasetVersion]) -> bool:
        base_bytes = filesystem.size_in_bytes(self.spark, base.location("merged"))
        return (
            len(deltas) > MAX_PENDING_BATCHES
            or 2 * self._bytes_of(deltas) >= base_bytes
        )

    def _bytes_of(self, deltas: list[DatasetVersion]) -> int:
        return sum(
            filesystem.size_in_bytes(self.spark, version.location("batch"))
            for version in deltas
        )

    def _read(self, live_versions: list[DatasetVersion]) -> DataFrame:
        base, *deltas = live_versions
        base_df = base.read("merged")
        if not deltas:
            return base_df
        delta_df = read_across_versions(deltas, "batch")
        may_broadcast = self.key and self._bytes_of(deltas) <= BROADCAST_BYTES
        if not may_broadcast or delta_df.count() > broadcast_row_limit(self.spark):
            return self._merge(base_df.unionByName(delta_df))
        # Broadcast the delta keys so that only matching base rows are shuffled.
        delta_keys_df = broadcast(delta_df.select(struct(*self.key).alias("_key")))
        join_condition = struct(*self.key) == col("_key")
        merged_df = self._merge(
            base_df.join(delta_keys_df, join_condition, "left_semi").unionByName(
                delta_df
            )
        )
        return base_df.join(delta_keys_df, join_condition, "left_anti").unionByName(
            merged_df
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows.select(*self.types)
        top_ranked_row = max_by(struct(*self.types), self.rank)
        return (
            rows.groupBy(*self.key)
            .agg(top_ranked_row.alias("winner"))
            .select("winner.*")
        )
