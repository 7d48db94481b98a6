"""Tables shared by many small feeds, with a ``folder`` column identifying the feed.

Each run commits all of its files atomically as one dataset version. That version holds the run's raw,
staged and ledger rows, the record versions it opened or closed, and the highest id it assigned per folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snaptrail.feed import Feed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.history_parts import (
    CLOSED,
    ENDED,
    OPEN,
    filter_open_versions,
    stored_types,
)
from snaptrail.outcomes import COUNT_COLUMNS
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import (
    DatasetVersion,
    VersionedDataset,
    read_across_versions,
)
from snaptrail.sources.store import LEDGER_TYPES

LOAD_TYPES = LEDGER_TYPES | dict.fromkeys(COUNT_COLUMNS, "bigint")


@dataclass(frozen=True)
class LandingStore:
    """Reads the committed tables of all folders. Before the first run, every table reads as empty."""

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS

    @property
    def runs(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path)

    def ledger(self) -> DataFrame:
        """Return the name, fingerprint, row count and timestamp of each loaded file."""
        return self._read(self.runs.editions(), "loads").select("folder", *LEDGER_TYPES)

    def summaries(self) -> DataFrame:
        """Return the outcome counts of each loaded file. Counts are null for adopted loads."""
        return self._read(self.runs.editions(), "loads").select(
            "folder", "snapshot_id", "row_count", *COUNT_COLUMNS
        )

    def highest_ids(self) -> DataFrame:
        """Return each folder's record id high-water mark as ``highest_record_id``."""
        return (
            self._read(self.runs.editions(), "ids")
            .groupBy("folder")
            .max()
            .toDF(*self.types("ids"))
        )

    def raw(self) -> DataFrame:
        return self._read(self.runs.editions(), "raw")

    def staged(self) -> DataFrame:
        return self._read(self.runs.editions(), "staged")

    def open_versions(self) -> DataFrame:
        """Return the open record versions with their fingerprints."""
        return self._open_versions(self.runs.editions())

    def history(self) -> DataFrame:
        runs = self.runs.editions()
        versions_df = self._read(runs, "history", CLOSED, ENDED).union(
            self._open_versions(runs)
        )
        return versions_df.select("folder", *self.feed.history_types)

    def types(self, table: str) -> dict[str, str]:
        types_by_table = {
            "loads": LOAD_TYPES,
            "ids": {"highest_record_id": "bigint"},
            "raw": self.feed.raw_types,
            "staged": self.feed.staged_types,
            "history": stored_types(self.feed),
        }
        return {"folder": "string"} | types_by_table[table]

    def _open_versions(self, runs: list[DatasetVersion]) -> DataFrame:
        return filter_open_versions(
            self._read(runs, "history", OPEN),
            self._read(runs, "history", ENDED),
            self.feed,
            ["folder"],
        )

    def _read(
        self, runs: list[DatasetVersion], table: str, *partitions: str
    ) -> DataFrame:
        if not runs:
            return create_literal_df(self.spark, self.types(table))
        return read_across_versions(
            runs, table, [f"part={value}" for value in partitions]
        ).select(*self.types(table))
