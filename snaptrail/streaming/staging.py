"""Clean and flag raw rows as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptrail.feed import Feed, to_ddl
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.staging import count_flags, stage
from snaptrail.sources import filesystem
from snaptrail.sources.frames import create_literal_df
from snaptrail.streaming import batches


@dataclass(frozen=True)
class StagingStream:
    """Appends each row to a staged table exactly once and maintains running flag counts per snapshot.

    There is no watermark, so late rows are never dropped.
    """

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS

    def start(
        self, raw: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        staged_df = stage(raw, self.feed)
        writer = (
            staged_df.writeStream.format("parquet")
            .partitionBy("snapshot_id")
            .option("path", self._staged)
        )
        return [
            batches.start(writer, f"{self.path}/progress/staged", interval),
            batches.start_aggregation_stream(
                count_flags(staged_df, self.feed),
                self._counts,
                f"{self.path}/progress/counts",
                interval,
            ),
        ]

    def staged(self) -> DataFrame:
        types = self.feed.staged_types
        if not filesystem.exists(self.spark, self._staged):
            return create_literal_df(self.spark, types)
        return (
            self.spark.read.schema(to_ddl(types)).parquet(self._staged).select(*types)
        )

    def counts(self) -> DataFrame:
        return self._counts.read()

    @property
    def _staged(self) -> str:
        return f"{self.path}/staged"

    @property
    def _counts(self) -> batches.BatchTable:
        types = dict.fromkeys(["snapshot_id", "row_count", *self.feed.flags], "bigint")
        return batches.BatchTable(
            self.spark,
            f"{self.path}/counts",
            types,
            key=["snapshot_id"],
            rank="row_count",
        )
