"""Parquet storage for the tables of a single feed.

    <path>/raw/load_id=<id>/snapshot_id=<n>/        rows as received
    <path>/staged/load_id=<id>/snapshot_id=<n>/     cleaned and flagged rows
    <path>/set_aside/load_id=<id>/snapshot_id=<n>/  rejected rows, for feeds that supply their own ids
    <path>/history/load_id=<id>/part=<part>/        the versions that this load opened or closed
    <path>/ledger/                                  one row per committed snapshot

A load writes one or more snapshots under a new load id, then commits them in order by appending
their ledger rows. Readers see only the folders listed in the ledger, so failed loads are invisible,
missing files are detected, and nothing is ever overwritten. A store supports a single writer.

Fingerprints of staged rows are computed on read, because they do not compress and would dominate
the table's size. History versions are stored with their fingerprints.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snaptrail.errors import CorruptStore, SchemaMismatch
from snaptrail.feed import FINGERPRINT_TYPES, Feed, to_ddl
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import history_parts
from snaptrail.operators.history_parts import CLOSED, ENDED, OPEN
from snaptrail.operators.skew import shuffle_partitions, estimate_task_count
from snaptrail.operators.staging import with_fingerprints
from snaptrail.operators.temporal import roll_back
from snaptrail.outcomes import COUNT_COLUMNS
from snaptrail.session import for_unsorted_write, with_small_tasks
from snaptrail.sources import filesystem
from snaptrail.sources.frames import create_literal_df

LEDGER_TYPES = {
    "snapshot_id": "bigint",
    "file_name": "string",
    "file_hash": "string",
    "row_count": "bigint",
    "processed_at": "timestamp_ntz",
}
SUMMARY_TYPES = dict.fromkeys(
    ["snapshot_id", "row_count", *COUNT_COLUMNS, "versions_after", "highest_record_id"],
    "bigint",
)
COMMIT_TYPES = {
    **LEDGER_TYPES,
    **SUMMARY_TYPES,
    "open_after": "bigint",
    "raw_kept": "boolean",
    "load_id": "string",
    # The number of files in each folder that this commit makes visible.
    "folders": "map<string,int>",
    # Whether this is the last snapshot that its load wrote.
    "ends_load": "boolean",
    # Whether the row represents imported history, up to and including its snapshot.
    "adopted": "boolean",
    # Number of prior replays. A row is superseded by any row from a later replay with an equal or lower snapshot id.
    "replay": "int",
    "history_schema": "string",
}
ROW_TABLES = ("raw", "staged", "set_aside")
FILE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

Commit = Mapping[str, Any]


@dataclass(frozen=True)
class Store:
    """Storage for a feed's tables. Readers call :meth:`read`; the other methods are for load jobs."""

    spark: SparkSession
    path: str
    feed: Feed = MOVEMENTS

    def read(self) -> "StoreState":
        """Return the current committed state. Later loads do not change the result."""
        ledger_path = f"{self.path}/ledger"
        if not filesystem.exists(self.spark, ledger_path):
            return StoreState(self, ())
        rows = (
            self.spark.read.schema(to_ddl(COMMIT_TYPES)).parquet(ledger_path).collect()
        )
        # Parquet would read the columns of another feed as nulls, and a load would delete every record.
        if rows and rows[0].history_schema != to_ddl(self._types("history")):
            raise SchemaMismatch(
                f"The store at {self.path} belongs to another feed: {rows[0].history_schema}"
            )
        commits: list[Commit] = []
        for row in sorted(rows, key=lambda row: (row.replay, row.snapshot_id)):
            while commits and commits[-1]["snapshot_id"] >= row.snapshot_id:
                commits.pop()
            commits.append(row.asDict())
        return StoreState(self, tuple(commits))

    def write_rows(self, table: str, load_id: str, df: DataFrame) -> DataFrame:
        """Write a load's raw, staged or rejected rows and return a DataFrame over the written files."""
        return self._write(table, load_id, df, "snapshot_id")

    def write_history(self, load_id: str, versions_df: DataFrame) -> DataFrame:
        """Write a load's versions partitioned by ``part`` and return a DataFrame over the written files."""
        return self._write("history", load_id, versions_df, "part")

    def with_folders(self, commits: Sequence[Commit], load_id: str) -> list[Commit]:
        """Add the load id and per-folder file counts to each commit. The first also lists the history folders."""
        table_folders = {
            table: self._folders(table, load_id) for table in (*ROW_TABLES, "history")
        }
        ledger_rows = []
        for commit in commits:
            suffix = f"/snapshot_id={commit['snapshot_id']}"
            folders = [
                folder
                for table in ROW_TABLES
                for folder in table_folders[table]
                if folder.endswith(suffix)
            ]
            folders += [] if ledger_rows else table_folders["history"]
            file_counts = {folder: self.count_files(folder) for folder in folders}
            ledger_rows.append({**commit, "load_id": load_id, "folders": file_counts})
        return ledger_rows

    def commit(self, commits: Sequence[Commit], replay: int = 0) -> None:
        """Atomically append rows to the ledger as a single file.

        The file is written to a temporary folder and then renamed. Appending in place could also
        publish files that a crashed commit left in the ledger's temporary directory.
        """
        if not commits:
            return
        metadata = {"history_schema": to_ddl(self._types("history")), "replay": replay}
        commits_df = create_literal_df(
            self.spark, COMMIT_TYPES, [{**commit, **metadata} for commit in commits]
        )
        ledger_path = f"{self.path}/ledger"
        temp_dir = filesystem.TemporaryFolder(
            self.spark, f"{ledger_path}/_pending-{uuid4().hex}"
        )
        commits_df.coalesce(1).write.mode("append").parquet(temp_dir.path)
        (part_file,) = [
            name
            for name in filesystem.list_names(self.spark, temp_dir.path)
            if name.endswith(".parquet")
        ]
        name = f"{replay}-from-{commits[0]['snapshot_id']}.parquet"
        filesystem.rename(
            self.spark, f"{temp_dir.path}/{part_file}", f"{ledger_path}/{name}"
        )
        temp_dir.remove()

    def scan(self, table: str, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of a table, including ``load_id``. Paths are relative to the store."""
        types = self._types(table) | {"load_id": "string"}
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_literal_df(self.spark, types)
        reader = self.spark.read.schema(to_ddl(types)).option(
            "basePath", f"{self.path}/{table}"
        )
        df = reader.parquet(*paths)
        return (with_fingerprints(df, self.feed) if table == "staged" else df).select(
            *types
        )

    def written(self, table: str, load_id: str) -> DataFrame:
        """Read the rows that a load wrote to a table, whether or not they are committed."""
        return self.scan(table, self._folders(table, load_id)).drop("load_id")

    def count_files(self, folder: str) -> int:
        return filesystem.count_files(self.spark, f"{self.path}/{folder}", "*.parquet")

    def _write(
        self, table: str, load_id: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        stored_cols = [
            name
            for name in self._types(table)
            if table != "staged" or name not in FINGERPRINT_TYPES
        ]
        writer = for_unsorted_write(df.select(*stored_cols)).write.options(
            **FILE_OPTIONS
        )
        writer.partitionBy(partition_col).parquet(
            f"{self.path}/{table}/load_id={load_id}"
        )
        return self.written(table, load_id)

    def _folders(self, table: str, load_id: str) -> list[str]:
        load_dir = f"{table}/load_id={load_id}"
        return [
            f"{load_dir}/{name}"
            for name in filesystem.list_names(self.spark, f"{self.path}/{load_dir}")
            if "=" in name
        ]

    def _types(self, table: str) -> dict[str, str]:
        return {
            "raw": self.feed.raw_types,
            "staged": self.feed.staged_types,
            "set_aside": self.feed.staged_types | {"set_aside_reason": "string"},
            "history": history_parts.stored_types(self.feed) | {"part": "string"},
        }[table]


@dataclass(frozen=True)
class StoreState:
    """A consistent view of a store's tables. Before the first load, all tables are empty.

    Reading a table with missing committed files raises :class:`CorruptStore`.
    """

    store: Store
    commits: tuple[Commit, ...]

    @property
    def head(self) -> int | None:
        """The highest committed snapshot id."""
        return self._latest("snapshot_id", None)

    @property
    def highest_record_id(self) -> int:
        return self._latest("highest_record_id")

    @property
    def version_count(self) -> int:
        return self._latest("versions_after")

    @property
    def open_count(self) -> int:
        return self._latest("open_after")

    @property
    def replays(self) -> int:
        return self._latest("replay")

    @property
    def loaded(self) -> list[Commit]:
        """The commits of snapshots loaded into this store, excluding imported history."""
        return [commit for commit in self.commits if not commit["adopted"]]

    def is_pending(self, snapshot_id: int) -> bool:
        return self.head is None or snapshot_id > self.head

    def through(self, snapshot_id: int) -> "StoreState":
        """Return the state of all tables as of an earlier snapshot."""
        if any(
            commit["adopted"] and commit["snapshot_id"] > snapshot_id
            for commit in self.commits
        ):
            raise ValueError(
                f"Snapshot {snapshot_id} lies within the history that the store adopted"
            )
        return replace(
            self,
            commits=tuple(
                commit
                for commit in self.commits
                if commit["snapshot_id"] <= snapshot_id
            ),
        )

    def in_small_tasks(self, row_count: int = 0) -> "StoreState":
        """Return this state in a new session with small splits and enough shuffle partitions for ``row_count`` rows."""
        spark = self.store.spark
        tuned_session = with_small_tasks(
            spark, max(shuffle_partitions(spark), estimate_task_count(spark, row_count))
        )
        return replace(self, store=replace(self.store, spark=tuned_session))

    def ledger(self) -> DataFrame:
        """Return each loaded snapshot's file name, file hash, row count and processing time."""
        return create_literal_df(self.store.spark, LEDGER_TYPES, self.loaded)

    def summaries(self) -> DataFrame:
        """Return each loaded snapshot's outcome counts, with the resulting version count and highest record id."""
        return create_literal_df(self.store.spark, SUMMARY_TYPES, self.loaded)

    def raw(self) -> DataFrame:
        return self._scan("raw").drop("load_id")

    def staged(self) -> DataFrame:
        return self._scan("staged").drop("load_id")

    def set_aside(self) -> DataFrame:
        return self._scan("set_aside").drop("load_id")

    def closed_versions(self) -> DataFrame:
        """Return the closed versions with their fingerprints."""
        versions_df = self._scan("history", [CLOSED, ENDED])
        for load_id, last_snapshot in self._stopped_loads().items():
            versions_df = versions_df.where(
                f"load_id != '{load_id}' OR coalesce(valid_to, valid_from) <= {last_snapshot}"
            )
        return versions_df.drop("part", "load_id")

    def open_versions(self) -> DataFrame:
        """Return the open versions with their fingerprints."""
        partial_loads = self._stopped_loads()
        opened_df = self._scan(
            "history",
            [OPEN],
            {commit["load_id"] for commit in self.commits} - partial_loads.keys(),
        )
        ended_df = self._scan("history", [ENDED])
        for load_id, last_snapshot in partial_loads.items():
            load_df = self._scan("history", [OPEN, CLOSED], [load_id]).where(
                f"part = '{OPEN}' OR valid_to > {last_snapshot}"
            )
            opened_df = opened_df.union(roll_back(load_df, last_snapshot))
            ended_df = ended_df.where(
                f"load_id != '{load_id}' OR valid_to <= {last_snapshot}"
            )
        return history_parts.filter_open_versions(
            opened_df, ended_df, self.store.feed
        ).drop("part", "load_id")

    def history(self) -> DataFrame:
        """Return every version of every record."""
        return (
            self.closed_versions()
            .union(self.open_versions())
            .select(*self.store.feed.history_types)
        )

    def current(self) -> DataFrame:
        """Return the id, version and business values of every current record."""
        feed = self.store.feed
        return self.open_versions().select(feed.record_id, "version", *feed.values)

    def changes(self, snapshot_id: int | None = None) -> DataFrame:
        """Return the change feed for one loaded snapshot, or all by default. Reads only the relevant loads' files."""
        commits = [
            commit
            for commit in self.loaded
            if snapshot_id in (None, commit["snapshot_id"])
        ]
        versions_df = self._scan(
            "history", [OPEN, CLOSED, ENDED], {commit["load_id"] for commit in commits}
        )
        snapshot_filter = col("snapshot_id").isin(
            [commit["snapshot_id"] for commit in commits]
        )
        return history_parts.build_change_feed(versions_df, self.store.feed).where(
            snapshot_filter
        )

    def create_views(self, prefix: str) -> None:
        """Register the tables as temporary views: ``<prefix>_raw``, ``<prefix>_history`` and so on."""
        for name in (
            *ROW_TABLES,
            "history",
            "current",
            "changes",
            "ledger",
            "summaries",
        ):
            getattr(self, name)().createOrReplaceTempView(f"{prefix}_{name}")

    def as_found(self) -> "StoreState":
        """Return a view of the files still present in the committed folders, for diagnosing corruption."""

        def recount_files(commit: Commit) -> Commit:
            file_counts = {
                folder: self.store.count_files(folder) for folder in commit["folders"]
            }
            return {
                **commit,
                "folders": {
                    folder: count for folder, count in file_counts.items() if count
                },
            }

        return replace(self, commits=tuple(map(recount_files, self.commits)))

    def _latest(self, name: str, default: int | None = 0):
        return self.commits[-1][name] if self.commits else default

    def _stopped_loads(self) -> dict[str, int]:
        """Map each partially visible load to its last visible snapshot. Its later changes must stay hidden."""
        last_commits = {commit["load_id"]: commit for commit in self.commits}
        return {
            load_id: commit["snapshot_id"]
            for load_id, commit in last_commits.items()
            if not commit["ends_load"]
        }

    def _scan(
        self,
        table: str,
        parts: Sequence[str] = ("",),
        load_ids: Iterable[str] | None = None,
    ) -> DataFrame:
        expected_counts = {
            folder: file_count
            for commit in self.commits
            if load_ids is None or commit["load_id"] in load_ids
            for folder, file_count in commit["folders"].items()
            if folder.startswith(f"{table}/") and folder.endswith(tuple(parts))
        }
        # Spark lists the files anyway, so check folders individually only to report which one has a mismatch.
        with suppress(AnalysisException):
            df = self.store.scan(table, expected_counts)
            if len(df._jdf.inputFiles()) == sum(expected_counts.values()):
                return df
        for folder, expected in expected_counts.items():
            if (actual := self.store.count_files(folder)) != expected:
                raise CorruptStore(
                    f"{self.store.path}/{folder} has {actual} files, but {expected} were committed"
                )
        return self.store.scan(table, expected_counts)
