"""Rebuild, roll back, migrate and verify a store. The source store is never modified."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from snaptrail.errors import LoadError, LossyMigration, ReconciliationFailed
from snaptrail.feed import Feed
from snaptrail.operators import load_audit, temporal
from snaptrail.operators.checks import compare_counts, reconcile_snapshots
from snaptrail.operators.history_parts import CLOSED, OPEN
from snaptrail.operators.staging import with_flags_and_fingerprints, with_fingerprints
from snaptrail.outcomes import COUNT_COLUMNS
from snaptrail.plans.load import (
    Delivery,
    LoadOptions,
    import_history,
    load_snapshots,
    require_empty,
    make_row_reader,
)
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.store import SUMMARY_TYPES, Commit, Store, StoreState


def rebuild_store(
    source: StoreState, target: Store, options: LoadOptions = LoadOptions()
) -> None:
    """Replay a store's raw layer into another store, for example after a cleaning rule changes.

    File names and hashes are preserved, so the same files are not ingested again. An interrupted
    rebuild resumes from its last commit.
    """
    target_state = target.read()
    pending = [
        commit
        for commit in source.commits
        if target_state.is_pending(commit["snapshot_id"])
    ]
    load_snapshots(
        target, commits_to_deliveries(pending), make_row_reader(source.raw()), options
    )


def commits_to_deliveries(commits: Sequence[Commit]) -> list[Delivery]:
    """Convert commits to deliveries so that their snapshots can be reloaded from the raw layer."""
    if missing_raw_ids := [
        commit["snapshot_id"] for commit in commits if not commit["raw_kept"]
    ]:
        raise LoadError(
            f"The store does not hold the raw rows of snapshots {missing_raw_ids}"
        )
    return [
        Delivery(commit["snapshot_id"], commit["file_name"], commit["file_hash"])
        for commit in commits
    ]


def restore_history(history: DataFrame, snapshot_id: int, target: Store) -> None:
    """Initialize an empty store with the history as of a snapshot, so later snapshots can be replayed."""
    import_history(target, temporal.roll_back(history, snapshot_id))


def copy_store(
    source: StoreState, target: Store, derive: Mapping[str, str] | None = None
) -> None:
    """Copy all tables into an empty store, migrating them to the target feed's schema.

    Snapshots are not reloaded, so record ids, versions and validity ranges are preserved. Columns
    missing from the new feed are dropped. Added or renamed columns need an entry in ``derive``: a
    SQL expression over the old columns. Type changes must be lossless. Flags and fingerprints are
    recomputed, and the copy is committed atomically.

    Copying ``state.through(n)`` to a store with the same feed rolls back the whole store. Copying
    also compacts the open versions into one location, making them cheaper to read after many loads.
    """
    feed = target.feed
    column_exprs = _resolve_column_expressions(source.store.feed, feed, derive or {})
    raw = source.raw()
    raw_exprs = {
        name: f"`{name}`" if name in raw.columns else "NULL"
        for name in feed.source_types
    }
    _require_lossless(source.history(), column_exprs, feed.value_types)
    _require_lossless(raw, raw_exprs, feed.source_types)
    tables = {
        "staged": source.staged(),
        "set_aside": source.set_aside(),
        "history": versions_by_part(source),
    }
    converted = {
        table: _convert_columns(df, column_exprs, feed.value_types)
        for table, df in tables.items()
    }
    target.commit(
        write_copy(
            source,
            target,
            raw=_convert_columns(raw, raw_exprs, feed.source_types),
            **converted,
        ).commits
    )


def versions_by_part(state: StoreState) -> DataFrame:
    """Return the full history with an open/closed ``part`` column, as a single load would write it."""
    open_versions = state.open_versions().withColumn("part", lit(OPEN))
    return open_versions.union(state.closed_versions().withColumn("part", lit(CLOSED)))


def write_copy(
    source: StoreState,
    target: Store,
    raw: DataFrame,
    staged: DataFrame,
    set_aside: DataFrame,
    history: DataFrame,
) -> StoreState:
    """Write a store's transformed tables to an empty store and return the target's uncommitted state."""
    require_empty(target)
    feed, load_id = target.feed, uuid4().hex
    target.write_rows("raw", load_id, raw)
    target.write_rows("staged", load_id, with_flags_and_fingerprints(staged, feed))
    target.write_rows(
        "set_aside", load_id, with_flags_and_fingerprints(set_aside, feed)
    )
    written = target.write_history(load_id, with_fingerprints(history, feed))

    if written.count() != source.version_count:
        raise ReconciliationFailed(
            f"The ledger counts {source.version_count} versions, but {written.count()} remain"
        )
    metadata_columns = [name for name in feed.history_types if name not in feed.values]
    if (
        not compare_counts(source.history(), written, metadata_columns)
        .where("expected_rows != actual_rows")
        .isEmpty()
    ):
        raise ReconciliationFailed(
            "The copied history differs in its ids, versions or validity"
        )
    commits = [
        {**commit, "ends_load": commit is source.commits[-1]}
        for commit in source.commits
    ]
    return StoreState(target, tuple(target.with_folders(commits, load_id)))


def verify_store(state: StoreState) -> DataFrame:
    """Reconcile the stored ledger, raw, staged and history tables. Return one row per snapshot with ``passed``.

    ``raw_rows`` is null if the load did not retain raw rows. ``wrong_counts`` is how many of the ledger's
    six outcome counts disagree with the history. Snapshots with missing files fail the check.
    """
    spark, feed, state = (
        state.store.spark,
        state.store.feed,
        state.as_found().in_small_tasks(),
    )
    history = versions_by_part(state)
    staged = state.staged()
    set_aside = state.set_aside()
    accepted = staged.join(set_aside, ["row_no", "snapshot_id"], "left_anti")
    # Exclude identifying columns, which may have been backfilled after a version's first snapshots.
    compare_columns = [name for name in feed.values if name not in feed.identifying]
    mismatches = reconcile_snapshots(
        accepted,
        history,
        [commit["snapshot_id"] for commit in state.loaded],
        compare_columns,
    )
    audit = load_audit.audit_load(
        load_audit.count_received(state.raw()),
        staged,
        history,
        mismatches,
        feed,
        (),
        set_aside,
    )

    ledger = create_literal_df(
        spark, SUMMARY_TYPES | {"raw_kept": "boolean"}, state.loaded
    )
    wrong_counts_expr = " + ".join(
        f"bigint(ledger.{name} != {name})" for name in COUNT_COLUMNS
    )
    failure_metrics = [
        metric for metric in load_audit.FAILURE_METRICS if metric != "lost_in_staging"
    ]
    row_count_checks = [
        "ledger_rows = coalesce(raw_rows, ledger_rows)",
        "ledger_rows = staged_rows",
    ]
    passed_expr = " AND ".join(
        [
            *row_count_checks,
            *(f"{metric} = 0" for metric in (*failure_metrics, "wrong_counts")),
        ]
    )
    return (
        ledger.selectExpr("snapshot_id", "struct(*) AS ledger")
        .join(audit, "snapshot_id", "left")
        .fillna(0)
        .selectExpr(
            "snapshot_id",
            "ledger.row_count AS ledger_rows",
            "IF(ledger.raw_kept, row_count, NULL) AS raw_rows",
            "staged_rows",
            *failure_metrics,
            f"{wrong_counts_expr} AS wrong_counts",
        )
        .selectExpr("*", f"{passed_expr} AS passed")
    )


def _resolve_column_expressions(
    old_feed: Feed, new_feed: Feed, derive: Mapping[str, str]
) -> dict[str, str]:
    """Map each value column of the new feed to a SQL expression over the old feed's columns."""
    if old_feed.source_id != new_feed.source_id:
        raise ValueError(
            "Record ids cannot be kept when the id column changes; rebuild the store instead"
        )
    if unknown := derive.keys() - set(new_feed.values):
        raise ValueError(f"The new feed has no values named {sorted(unknown)}")
    if unmapped := set(new_feed.values) - set(old_feed.values) - derive.keys():
        raise ValueError(
            f"Say how to derive the new values {sorted(unmapped)}, if only as NULL"
        )
    return {name: derive.get(name, f"`{name}`") for name in new_feed.values}


def _convert_columns(
    df: DataFrame, column_exprs: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expr).cast(types[name]) for name, expr in column_exprs.items()}
    )


def _require_lossless(
    df: DataFrame, column_exprs: Mapping[str, str], types: Mapping[str, str]
) -> None:
    """Raise ``LossyMigration`` if a round-trip cast through the new type changes any value."""
    projected = df.selectExpr(
        *[f"{expr} AS `{name}`" for name, expr in column_exprs.items()]
    )
    loss_exprs = [
        F.expr(
            f"count_if(NOT try_cast(try_cast(`{name}` AS {types[name]}) AS {type_}) <=> `{name}`) AS `{name}`"
        )
        for name, type_ in projected.dtypes
        if type_ not in (types[name], "void")
    ]
    losses = (
        {
            name: count
            for name, count in projected.agg(*loss_exprs).first().asDict().items()
            if count
        }
        if loss_exprs
        else {}
    )
    if losses:
        raise LossyMigration(f"The new types would alter stored values: {losses}")
