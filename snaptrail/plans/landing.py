"""Load the landing folders of multiple feeds from a table of files.

The input has ``file_id``, ``folder``, ``file_name`` and the bytes as ``content``. All feeds and all
their pending snapshots go through the same few Spark jobs; there is no loop over either.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, localtimestamp

from snaptrail.errors import LoadError
from snaptrail.feed import Feed
from snaptrail.operators import admission, history_parts, load_audit
from snaptrail.operators.skew import skew_safe_join, apply_per_group
from snaptrail.operators.staging import stage
from snaptrail.operators.versions import extend_history, make_per_feed_id_assigner
from snaptrail.outcomes import COUNT_COLUMNS
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df, repartition_small_scan
from snaptrail.sources.landing_store import LOAD_TYPES, LandingStore
from snaptrail.sources.parquet_bytes import (
    IS_VALIDATION_RESULT,
    OK,
    VALIDATION_RESULT_TYPES,
    decode_files,
)
from snaptrail.sources.publication import DatasetVersion, VersionedDataset

log = logging.getLogger(__name__)

SCOPE = ["folder"]
FILE = ["file_id", "folder", "snapshot_id"]


class _ReconciliationFailure(Exception):
    """Raised to abort a run's dataset version. ``files`` holds the files that failed reconciliation."""

    def __init__(self, files: DataFrame):
        super().__init__()
        self.files = files


def publish_raw_layer(
    files: DataFrame, feed: Feed, output: VersionedDataset
) -> DatasetVersion:
    """Publish the unmodified rows of valid snapshot files as ``raw``, and list invalid files in ``refused``."""
    snapshots = repartition_small_scan(
        admission.filter_snapshot_files(files, feed), "file_id"
    )
    with scratch.scope(), output.new_edition() as dataset_version:
        decoded = scratch.save(
            decode_files(snapshots, [*FILE, "file_name"], feed.source_types)
        ).frame
        rows = decoded.where(f"NOT {IS_VALIDATION_RESULT}").select(
            *FILE, "row_no", *feed.source_types
        )
        rejected_files = decoded.where(f"status != '{OK}'").select(
            *FILE, "file_name", *VALIDATION_RESULT_TYPES
        )
        dataset_version.write_all(
            {"raw": lambda: rows, "refused": lambda: rejected_files}
        )
    return dataset_version


def import_loads(store: LandingStore, ledger: DataFrame, history: DataFrame) -> None:
    """Initialize an empty store from an existing ledger and history covering multiple folders."""
    if store.runs.editions():
        raise LoadError(f"The store at {store.path} already holds loads")
    with scratch.scope(), store.runs.new_edition() as run:
        _write_history(run, history_parts.to_history_parts(history, store.feed, SCOPE))
        tables = {
            table: create_literal_df(store.spark, store.types(table))
            for table in ("raw", "staged", "loads")
        }
        tables["loads"] = tables["loads"].unionByName(ledger, allowMissingColumns=True)
        for table, df in tables.items():
            run.write(table, df.select(*store.types(table)))


def ingest_landing(files: DataFrame, store: LandingStore) -> DataFrame:
    """Load each folder's new snapshots up to its first bad file, without blocking other folders.

    Returns every snapshot file's ``status`` and, if it was loaded, its row and outcome counts.
    """
    if store.feed.source_id:
        raise ValueError(
            "Drop folders are loaded by inference; give a feed with its own ids a Store"
        )
    with scratch.scope():
        snapshots = admission.filter_snapshot_files(files, store.feed)
        new_files = repartition_small_scan(snapshots, "file_id").join(
            store.ledger(), ["folder", "snapshot_id"], "left_anti"
        )
        decoded = scratch.save(
            decode_files(new_files, ["file_id"], store.feed.source_types)
        ).frame
        file_hashes = admission.with_file_hash(snapshots).select(
            *FILE, "file_name", "file_hash"
        )
        usable_flags = _flag_usable_files(decoded, store.feed)
        while True:
            flagged_files = scratch.save(
                file_hashes.join(usable_flags, "file_id", "left")
            ).frame
            file_actions = scratch.save(
                admission.assign_load_actions(flagged_files, store.ledger(), "usable")
            )
            try:
                with store.runs.new_edition() as run:
                    loads = _write_run(
                        run,
                        store,
                        file_actions,
                        decoded.where(f"NOT {IS_VALIDATION_RESULT}"),
                    )
                    return run.write(
                        "files", _build_file_report(file_actions.frame, loads)
                    )
            except _ReconciliationFailure as failure:
                log.error(
                    "%d files did not reconcile; running again without them",
                    failure.files.count(),
                )
                usable_flags = usable_flags.join(failure.files, "file_id", "left_anti")


def _flag_usable_files(decoded: DataFrame, feed: Feed) -> DataFrame:
    failure_conditions = [
        field.fails_on(col(field.source)) for field in feed.fields if field.fails_on
    ]
    is_invalid = reduce(or_, failure_conditions, expr(f"status != '{OK}'"))
    return decoded.groupBy("file_id").agg((count_if(is_invalid) == 0).alias("usable"))


def _write_run(
    run: DatasetVersion,
    store: LandingStore,
    file_actions: scratch.Saved,
    decoded: DataFrame,
) -> DataFrame:
    """Write and reconcile the tables for the admitted files, and return their ledger rows."""
    feed = store.feed
    admitted = _admitted_files(file_actions)
    first_snapshots = scratch.save(
        admitted.frame.groupBy(*SCOPE).agg(
            expr("min(snapshot_id) AS first_snapshot_id")
        )
    )

    raw = run.write(
        "raw",
        skew_safe_join(decoded, admitted, ["file_id"], "inner").select(
            *SCOPE, *feed.raw_types
        ),
    )
    staged = run.write("staged", stage(raw, feed))
    rows = skew_safe_join(staged, admitted, [*SCOPE, "snapshot_id"])
    # Folders without a new file are excluded from the comparison, and nothing is written for them.
    open_versions = skew_safe_join(
        store.open_versions(), first_snapshots, SCOPE, "inner"
    )
    open_versions = open_versions.withColumnRenamed(
        "first_snapshot_id", "next_snapshot_id"
    )
    changes = extend_history(
        open_versions,
        rows,
        feed,
        make_per_feed_id_assigner(store.highest_ids(), SCOPE),
        SCOPE,
    )
    written = _write_history(run, changes)

    versions = skew_safe_join(
        load_audit.with_carried_over_versions(written, open_versions, feed, SCOPE),
        first_snapshots,
        SCOPE,
        "inner",
    )
    mismatches = load_audit.reconcile_steps(rows, versions, feed, SCOPE)
    audit = load_audit.audit_load(
        load_audit.count_received(raw, SCOPE), staged, written, mismatches, feed, SCOPE
    )
    loads = run.write(
        "loads",
        admitted.frame.join(audit, [*SCOPE, "snapshot_id"], "left")
        .fillna(0)
        .withColumn("processed_at", localtimestamp())
        .select("file_id", *SCOPE, *LOAD_TYPES, *load_audit.FAILURE_METRICS),
    )
    failed_loads = loads.where(
        " OR ".join(f"{metric} != 0" for metric in load_audit.FAILURE_METRICS)
    )
    if not failed_loads.isEmpty():
        raise _ReconciliationFailure(failed_loads)
    return loads


def _admitted_files(file_actions: scratch.Saved) -> scratch.Saved:
    """Return the files to load, each with the ``next_snapshot_id`` to be loaded from the same folder."""
    ordered = apply_per_group(
        file_actions.narrowed(file_actions.frame.where(f"action = '{admission.LOAD}'")),
        SCOPE,
        lambda files, windows: windows.preceding(
            files, SCOPE, [desc("snapshot_id")], "snapshot_id", 1
        ),
    )
    return scratch.save(
        ordered.selectExpr(
            *FILE, "file_name", "file_hash", "get(preceding, 0) AS next_snapshot_id"
        )
    )


def _write_history(run: DatasetVersion, versions: DataFrame) -> DataFrame:
    written = run.write("history", versions, ["part"])
    run.write(
        "ids",
        written.groupBy(*SCOPE).agg(F.max("record_id").alias("highest_record_id")),
    )
    return written


def _build_file_report(file_actions: DataFrame, loads: DataFrame) -> DataFrame:
    metric_columns = ["row_count", *COUNT_COLUMNS]
    when_clauses = " ".join(
        f"WHEN '{action}' THEN '{status}'"
        for action, status in admission.STATUS_BY_ACTION.items()
    )
    return file_actions.join(
        loads.select("file_id", *metric_columns), "file_id", "left"
    ).selectExpr(*FILE, f"CASE action {when_clauses} END AS status", *metric_columns)
