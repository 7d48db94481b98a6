"""Load a folder of snapshot files into a store. Idempotent, so it is safe to rerun at any time."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from snaptrail.errors import LoadError, SnapshotRejected
from snaptrail.operators import admission
from snaptrail.plans.load import (
    Delivery,
    LoadOptions,
    load_snapshots,
    replace_snapshots,
    make_row_reader,
)
from snaptrail.plans.maintenance import commits_to_deliveries
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.snapshot_folder import SnapshotFolder
from snaptrail.sources.store import Store, StoreState

log = logging.getLogger(__name__)

DELIVERY_TYPES = {"snapshot_id": "bigint", "file_name": "string", "file_hash": "string"}


@dataclass(frozen=True)
class FileResult:
    """The ingestion status of one snapshot file in a run."""

    snapshot_id: int
    file_name: str
    status: str


def ingest(
    input_folder: str,
    store: Store,
    options: LoadOptions = LoadOptions(),
    recheck: int | None = None,
) -> list[FileResult]:
    """Load a folder's new snapshots in ascending id order, and return the status of every file.

    Raises :class:`SnapshotRejected` if a file differs from the one loaded under its snapshot id, or
    is new although a later snapshot is already loaded. The files before it are loaded first.

    By default, every file is read to compute its hash. For folders with long retention, ``recheck``
    limits this to that many of the latest loads, and older files are assumed to be unchanged.
    """
    folder = SnapshotFolder(store.spark, input_folder, store.feed)
    snapshots = folder.discover()
    if not snapshots:
        log.warning("No snapshot files in %s", input_folder)
        return []
    state = store.read()
    trusted_commits = [] if recheck is None else state.loaded[::-1][recheck:]
    hashes = {commit["file_name"]: commit["file_hash"] for commit in trusted_commits}
    if files_to_hash := [name for name in snapshots if name not in hashes]:
        hashes |= folder.fingerprints(files_to_hash)
    deliveries = [
        Delivery(snapshot_id, name, hashes[name])
        for name, snapshot_id in snapshots.items()
    ]
    actions = _decide_file_actions(state, deliveries)

    load_snapshots(
        store,
        [
            delivery
            for delivery in deliveries
            if actions[delivery.file_name] == admission.LOAD
        ],
        lambda batch: folder.read(
            {delivery.file_name: delivery.snapshot_id for delivery in batch}
        ),
        options,
    )

    results = [
        FileResult(snapshot_id, name, admission.STATUS_BY_ACTION[actions[name]])
        for name, snapshot_id in snapshots.items()
    ]
    for name, snapshot_id in snapshots.items():
        if actions[name] == admission.REJECT_CHANGED:
            raise SnapshotRejected(
                f"Snapshot {snapshot_id} is already loaded, and {name} has other content",
                results,
            )
        if actions[name] == admission.REJECT_LATE:
            head = store.read().head
            raise SnapshotRejected(
                f"Snapshot {snapshot_id} is out of order: snapshot {head} is already loaded",
                results,
            )
    return results


def replay_late(
    path: str, store: Store, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Load a late-arriving snapshot file, replay the snapshots after it, and return the history.

    The store rolls back to before the late snapshot, loads it, and reloads the later ones from its
    retained raw rows, all in one commit. Earlier snapshots are untouched, and an already loaded
    file is a no-op. Later versions may get different ids, so each includes the
    ``former_record_id`` and ``former_version`` that its source row had opened, if any.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = SnapshotFolder(store.spark, parent or ".", store.feed)
    before = store.read()
    if (snapshot_id := folder.discover().get(name)) is None:
        raise LoadError(f"There is no snapshot at {path}")
    late_delivery = Delivery(snapshot_id, name, folder.fingerprints([name])[name])
    action = _decide_file_actions(before, [late_delivery])[name]
    if action == admission.REJECT_CHANGED:
        result = FileResult(snapshot_id, name, admission.STATUS_BY_ACTION[action])
        raise SnapshotRejected(
            f"Snapshot {snapshot_id} is already loaded, and {name} has other content",
            [result],
        )

    def read_rows(batch: Sequence[Delivery]) -> DataFrame:
        stored_rows = make_row_reader(before.raw())(batch)
        return (
            stored_rows.unionByName(folder.read({name: snapshot_id}))
            if late_delivery in batch
            else stored_rows
        )

    if action != admission.SKIP:
        deliveries_to_replay = commits_to_deliveries(
            [commit for commit in before.commits if commit["snapshot_id"] > snapshot_id]
        )
        replace_snapshots(
            store,
            [late_delivery, *deliveries_to_replay],
            read_rows,
            replace(options, keep_raw=True),
        )
    join_key = ["valid_from", "source_row"]
    history = store.read().history()
    renames = {store.feed.record_id: "former_record_id", "version": "former_version"}
    former_ids = (
        before.history().select(*join_key, *renames).withColumnsRenamed(renames)
    )
    return history.join(former_ids, join_key, "left").select(
        *history.columns, *renames.values()
    )


def _decide_file_actions(
    state: StoreState, deliveries: list[Delivery]
) -> dict[str, str]:
    spark = state.store.spark
    files = create_literal_df(
        spark, DELIVERY_TYPES, map(asdict, deliveries)
    ).selectExpr("'' AS folder", "*")
    ledger = create_literal_df(spark, DELIVERY_TYPES, state.commits).selectExpr(
        "'' AS folder", "*"
    )
    return dict(
        admission.assign_load_actions(files, ledger)
        .select("file_name", "action")
        .collect()
    )
