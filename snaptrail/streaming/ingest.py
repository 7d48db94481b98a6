"""Keep a store up to date from a stream of raw rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from snaptrail.errors import LoadError
from snaptrail.plans.load import Delivery, LoadOptions, load_snapshots, make_row_reader
from snaptrail.session import for_unsorted_write
from snaptrail.sources import filesystem
from snaptrail.sources.publication import (
    DatasetVersion,
    VersionedDataset,
    read_across_versions,
)
from snaptrail.sources.store import Store
from snaptrail.streaming import batches


@dataclass(frozen=True)
class IngestStream:
    """Buffers rows until their snapshot is complete, then runs a regular snapshot load.

    Snapshots must arrive in ascending order, and a batch may contain several or part of one. A snapshot
    is complete once a row with a higher snapshot id arrives, or once :meth:`finish` signals the end of
    input. Loading a partial snapshot would mark the missing records as deleted.
    """

    store: Store
    path: str
    options: LoadOptions = LoadOptions()

    def start(
        self, raw: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            batches.start(
                raw.writeStream.foreachBatch(self.apply),
                f"{self.path}/progress",
                interval,
            )
        ]

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Buffer a batch unless it is a replay, then load any pending snapshots that are complete."""
        if batch_id >= self._held.next_number():
            with self._held.new_edition(batch_id) as batch:
                # Partition by snapshot so that a batch's snapshot ids can be listed without a scan.
                batch_df = for_unsorted_write(
                    raw.withColumn("of_snapshot", col("snapshot_id"))
                )
                batch.write("rows", batch_df, ["of_snapshot"])
                state = self.store.read()
                if late_ids := [
                    snapshot_id
                    for snapshot_id in self._snapshots_in(batch)
                    if not state.is_pending(snapshot_id)
                ]:
                    raise LoadError(
                        f"Rows of snapshot {late_ids[0]} came after snapshot {state.head} was loaded"
                    )
        self._load(input_ended=False)

    def finish(self) -> None:
        """Load the final snapshot. Call this after the stream has stopped and all rows have arrived."""
        self._load(input_ended=True)

    @property
    def _held(self) -> VersionedDataset:
        return VersionedDataset(self.store.spark, f"{self.path}/held")

    def _snapshots_in(self, batch: DatasetVersion) -> list[int]:
        names = filesystem.list_names(self.store.spark, batch.location("rows"))
        return [
            int(name.removeprefix("of_snapshot="))
            for name in names
            if name.startswith("of_snapshot=")
        ]

    def _load(self, input_ended: bool) -> None:
        state = self.store.read()
        buffered_batches, pending_ids = [], set()
        for batch in reversed(self._held.editions()):
            snapshot_ids = self._snapshots_in(batch)
            buffered_batches.append(batch)
            pending_ids.update(filter(state.is_pending, snapshot_ids))
            if not all(map(state.is_pending, snapshot_ids)):
                break
        complete_ids = sorted(pending_ids) if input_ended else sorted(pending_ids)[:-1]
        if complete_ids:
            deliveries = [Delivery(snapshot_id) for snapshot_id in complete_ids]
            load_snapshots(
                self.store,
                deliveries,
                make_row_reader(read_across_versions(buffered_batches, "rows")),
                self.options,
            )
