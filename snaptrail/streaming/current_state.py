"""Maintain a serving table of current records from versions that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptrail.feed import VERSION_TYPES, Feed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import temporal
from snaptrail.streaming import batches


@dataclass(frozen=True)
class CurrentStateStream:
    """Upserts each record's highest version, and deletes the record if that version is closed.

    Deletes are retained as tombstones, so a late-arriving older version cannot restore the record.
    """

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS

    def start(
        self, versions_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            batches.start(
                versions_df.writeStream.foreachBatch(self.apply),
                f"{self.path}/progress",
                interval,
            )
        ]

    def apply(self, versions_df: DataFrame, batch_id: int) -> None:
        self._table.apply(versions_df, batch_id)

    def current(self) -> DataFrame:
        return temporal.current(self._table.read(), self.feed)

    @property
    def _table(self) -> batches.BatchTable:
        types = (
            {self.feed.record_id: "bigint"}
            | VERSION_TYPES
            | self.feed.value_types
            | {"is_current": "boolean"}
        )
        return batches.BatchTable(
            self.spark,
            f"{self.path}/serving",
            types,
            key=[self.feed.record_id],
            rank="version",
        )
