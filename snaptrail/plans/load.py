"""Apply snapshots to a store: each exactly once, in order, and atomically.

A backlog is written in one pass. Each snapshot is then validated, and gets its ledger row only if
it and all earlier snapshots pass.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from snaptrail.errors import LoadError, ReconciliationFailed
from snaptrail.functions.measures import counts
from snaptrail.operators import checks, history_parts, load_audit, timeline
from snaptrail.operators.keyed_versions import (
    extend_keyed_history,
    find_rows_to_quarantine,
)
from snaptrail.operators.skew import has_skewed_groups, estimate_task_count
from snaptrail.operators.staging import stage
from snaptrail.operators.versions import extend_history, make_id_assigner
from snaptrail.outcomes import CORRECTED, COUNT_COLUMNS, DELETIONS, UNCHANGED
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df, repartition_small_scan
from snaptrail.sources.store import Store, StoreState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A snapshot to load and its source file, if any."""

    snapshot_id: int
    file_name: str | None = None
    file_hash: str | None = None


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading snapshots.

    ``batch_size`` is the maximum number of snapshots written in one pass, which bounds the work
    lost in a crash. Disable ``keep_raw`` if the raw rows are already stored in a separate table.
    ``before_commit`` is called with each snapshot id after all writes and checks; if it raises, the
    run stops at that snapshot.
    """

    batch_size: int = 32
    keep_raw: bool = True
    before_commit: Callable[[int], None] | None = None


ReadRows = Callable[[Sequence[Delivery]], DataFrame]


def load_snapshots(
    store: Store,
    deliveries: Sequence[Delivery],
    read_rows: ReadRows,
    options: LoadOptions,
) -> None:
    """Load snapshots given in ascending order. A failure stops the run and leaves earlier ones committed."""
    for batch in _split_into_batches(deliveries, options):
        before, load_id = store.read(), uuid4().hex
        if not before.is_pending(batch[0].snapshot_id):
            raise LoadError(
                f"Snapshot {batch[0].snapshot_id} does not follow snapshot {before.head}"
            )
        try:
            audit = _write_load(before, load_id, batch, read_rows, options)
        except (LoadError, PySparkException, Py4JJavaError) as error:
            if len(batch) > 1:
                log.warning(
                    "A pass over %d snapshots failed; loading them in halves to find the cause",
                    len(batch),
                )
                load_snapshots(
                    store,
                    batch,
                    read_rows,
                    replace(options, batch_size=(len(batch) + 1) // 2),
                )
            elif isinstance(error, LoadError):
                raise
            else:
                raise LoadError(
                    f"Snapshot {batch[0].snapshot_id} failed: {error}"
                ) from error
        else:
            # If a snapshot fails validation or is rejected by the hook, still commit the ones before it.
            ledger_rows: list[dict] = []
            try:
                ledger_rows.extend(_iter_ledger_rows(before, batch, audit, options))
            finally:
                _commit(
                    before, store.with_folders(ledger_rows, load_id), before.replays
                )


def replace_snapshots(
    store: Store,
    deliveries: Sequence[Delivery],
    read_rows: ReadRows,
    options: LoadOptions,
) -> None:
    """Replace all stored snapshots from the first delivery onward in one commit. Deliveries must be ascending."""
    original_state = store.read()
    state = base_state = original_state.through(deliveries[0].snapshot_id - 1)
    for batch in _split_into_batches(deliveries, options):
        load_id = uuid4().hex
        ledger_rows = list(
            _iter_ledger_rows(
                state,
                batch,
                _write_load(state, load_id, batch, read_rows, options),
                options,
            )
        )
        state = replace(
            state, commits=(*state.commits, *store.with_folders(ledger_rows, load_id))
        )
    _commit(
        original_state,
        state.commits[len(base_state.commits) :],
        original_state.replays + 1,
    )


def merge_pending(
    store: Store, raw: DataFrame, options: LoadOptions = LoadOptions()
) -> list[int]:
    """Load the snapshots in a raw table that are newer than the store's latest, and return their ids."""
    pending_ids = list(
        filter(store.read().is_pending, timeline.collect_snapshot_ids(raw))
    )
    load_snapshots(
        store,
        [Delivery(snapshot_id) for snapshot_id in pending_ids],
        make_row_reader(raw),
        options,
    )
    return pending_ids


def make_row_reader(raw: DataFrame) -> ReadRows:
    """Return a reader that filters a raw table to the snapshots in a batch."""
    return lambda batch: raw.where(
        col("snapshot_id").isin([delivery.snapshot_id for delivery in batch])
    )


def import_history(store: Store, history: DataFrame) -> None:
    """Initialize an empty store from an external history, copying its rows as is.

    Later loads treat a version as open only if it is current and is its record's highest version.
    """
    require_empty(store)
    load_id, totals = uuid4().hex, Observation()
    metrics = [
        expr("max(greatest(valid_from, valid_to)) AS snapshot_id"),
        expr("count(*) AS versions_after"),
        expr(f"count_if(part = '{history_parts.OPEN}') AS open_after"),
        expr(f"max({store.feed.record_id}) AS highest_record_id"),
    ]
    with scratch.scope():
        store.write_history(
            load_id,
            history_parts.to_history_parts(history, store.feed).observe(
                totals, *metrics
            ),
        )
    if totals.get["versions_after"]:
        ledger_row = totals.get | {
            "processed_at": datetime.now(),
            "ends_load": True,
            "adopted": True,
        }
        store.commit(store.with_folders([ledger_row], load_id))


def require_empty(store: Store) -> None:
    if store.read().commits:
        raise LoadError(f"The store at {store.path} already holds a history")


def _split_into_batches(
    deliveries: Sequence[Delivery], options: LoadOptions
) -> list[Sequence[Delivery]]:
    return [
        deliveries[start : start + options.batch_size]
        for start in range(0, len(deliveries), options.batch_size)
    ]


@scratch.scope()
def _write_load(
    before: StoreState,
    load_id: str,
    batch: Sequence[Delivery],
    read_rows: ReadRows,
    options: LoadOptions,
) -> dict[int, dict]:
    """Write all tables for a load, and return the audit metrics keyed by snapshot id."""
    store = before.in_small_tasks().store
    feed = before.store.feed
    snapshot_ids = [delivery.snapshot_id for delivery in batch]
    raw = (
        store.write_rows("raw", load_id, read_rows(batch))
        if options.keep_raw
        else read_rows(batch)
    )
    row_counts = Observation()
    observed = repartition_small_scan(raw, "row_no").observe(
        row_counts, *counts(**{f"of_{n}": f"snapshot_id = {n}" for n in snapshot_ids})
    )
    store.write_rows("staged", load_id, stage(observed, feed))
    received = [
        {"snapshot_id": snapshot_id, "row_count": count}
        for snapshot_id, count in zip(snapshot_ids, row_counts.get.values())
    ]

    total_rows = before.open_count + sum(entry["row_count"] for entry in received)
    before = before.in_small_tasks(total_rows)
    store = before.store
    staged = before.store.written("staged", load_id)
    open_versions = before.open_versions().selectExpr(
        "*", f"bigint({snapshot_ids[0]}) AS next_snapshot_id"
    )
    rows = timeline.with_next_snapshot_id(staged, snapshot_ids)
    if feed.source_id:
        quarantined = store.write_rows(
            "set_aside", load_id, find_rows_to_quarantine(staged, feed)
        )
        rows = rows.join(quarantined, ["row_no", "snapshot_id"], "left_anti")
        changes = extend_keyed_history(
            open_versions, before.closed_versions(), rows, feed
        )
    else:
        quarantined = None
        assign_ids = make_id_assigner(before.highest_record_id)
        mostly_stored = 3 * before.open_count > total_rows
        changes = extend_history(
            open_versions, rows, feed, assign_ids, (), total_rows, mostly_stored
        )
    written = store.write_history(load_id, changes)

    few_duplicates = estimate_task_count(
        store.spark, total_rows
    ) > 1 and not has_skewed_groups(staged, feed.key)
    versions = load_audit.with_carried_over_versions(written, open_versions, feed)
    mismatches = checks.reconcile_snapshots(
        rows, versions, snapshot_ids, feed.values, few_duplicates
    )
    received = create_literal_df(
        store.spark, {"snapshot_id": "bigint", "row_count": "bigint"}, received
    )
    audit = load_audit.audit_load(
        received, staged, written, mismatches, feed, set_aside=quarantined
    )
    return {row.snapshot_id: row.asDict() for row in audit.collect()}


def _commit(before: StoreState, commits: Sequence[Mapping], replay: int) -> None:
    current_state = before.store.read()
    if (current_state.head, current_state.replays) != (before.head, before.replays):
        raise LoadError(
            f"Another job committed to {before.store.path} during this load"
        )
    before.store.commit(commits, replay)


def _iter_ledger_rows(
    before: StoreState,
    batch: Sequence[Delivery],
    audit: dict[int, dict],
    options: LoadOptions,
) -> Iterator[dict]:
    """Yield each snapshot's ledger row, raising at the first that fails validation or ``before_commit``."""
    if unexpected_ids := audit.keys() - {delivery.snapshot_id for delivery in batch}:
        raise ReconciliationFailed(
            f"The load wrote rows that belong to none of its snapshots: {unexpected_ids}"
        )
    version_count = before.version_count
    open_count = before.open_count
    highest_id = before.highest_record_id
    for delivery in batch:
        metrics = audit[delivery.snapshot_id]
        _validate_load_audit(delivery, metrics, open_count)
        summary = {name: metrics[name] for name in ("row_count", *COUNT_COLUMNS)}
        log.info("Snapshot %d reconciles: %s", delivery.snapshot_id, summary)
        if options.before_commit:
            options.before_commit(delivery.snapshot_id)
        version_count = version_count + metrics["opened"]
        open_count = metrics["row_count"] - metrics["set_aside"]
        highest_id = max(highest_id, metrics["highest_opened_id"])
        yield {
            **asdict(delivery),
            **summary,
            "versions_after": version_count,
            "open_after": open_count,
            "highest_record_id": highest_id,
            "processed_at": datetime.now(),
            "raw_kept": options.keep_raw,
            "ends_load": delivery == batch[-1],
            "adopted": False,
        }


def _validate_load_audit(delivery: Delivery, metrics: Mapping, open_count: int) -> None:
    """Raise unless all checks passed and every version that the ledger counts as open has an outcome."""
    if failures := {
        name: metrics[name] for name in load_audit.FAILURE_METRICS if metrics[name]
    }:
        raise ReconciliationFailed(
            f"Snapshot {delivery.snapshot_id} does not reconcile: {failures}"
        )
    compared_count = sum(
        metrics[outcome.lower()] for outcome in (UNCHANGED, CORRECTED, *DELETIONS)
    )
    if compared_count != open_count:
        raise ReconciliationFailed(
            f"Snapshot {delivery.snapshot_id} was compared with {compared_count} versions, but {open_count} should be open"
        )
