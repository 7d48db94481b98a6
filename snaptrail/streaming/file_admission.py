"""Assign a load action to each snapshot file as it arrives, across multiple landing folders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from snaptrail.feed import Feed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import admission
from snaptrail.operators.skew import skew_safe_join
from snaptrail.sources import scratch
from snaptrail.streaming import batches

LISTING_TYPES = {
    "file_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
}
FILE_TYPES = LISTING_TYPES | {"content": "binary"}
DECISION_TYPES = LISTING_TYPES | {
    "snapshot_id": "bigint",
    "file_hash": "string",
    "action": "string",
}


@dataclass(frozen=True)
class FileAdmissionStream:
    """Appends one decision per snapshot file to a log. Batches must be in arrival order.

    The log's accepted files are the only state, so state and log cannot diverge. They are stored
    separately from other decisions and hash-partitioned by folder into ``shelves`` buckets. A batch
    reads only the buckets for its own folders. The bucket count must not change for a given path.
    """

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS
    shelves: int = 16

    def start(
        self, files_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            batches.start(
                files_df.writeStream.foreachBatch(self.apply),
                f"{self.path}/progress",
                interval,
            )
        ]

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        if self._log.has_batch(batch_id):
            return
        bucket = pmod(F.hash("folder"), lit(self.shelves))
        with scratch.scope():
            hashed_df = admission.with_file_hash(
                admission.filter_snapshot_files(files_df, self.feed)
            ).drop("content")
            incoming = scratch.save(hashed_df, shelves=collect_set(bucket))
            accepted_df = self._log.read().where(
                col("shelf").isin(list(incoming.measured["shelves"]))
            )
            accepted_df = skew_safe_join(
                accepted_df,
                incoming.frame.select("folder").distinct(),
                ["folder"],
                "inner",
            )
            decisions_df = admission.assign_load_actions_by_arrival(
                incoming.frame, accepted_df
            )
            self._log.apply(
                decisions_df.withColumn(
                    "shelf", when(col("action") == admission.LOAD, bucket)
                ),
                batch_id,
            )

    def decisions(self) -> DataFrame:
        return self._log.read().drop("shelf")

    @property
    def _log(self) -> batches.BatchTable:
        types = DECISION_TYPES | {"shelf": "int"}
        return batches.BatchTable(
            self.spark, f"{self.path}/decisions", types, layout=["shelf"]
        )
