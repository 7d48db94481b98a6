from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from snaptrail.errors import LoadError, ReconciliationFailed
from snaptrail.movements import MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.operators import checks, load_audit
from snaptrail.operators.staging import stage
from snaptrail.plans import load
from snaptrail.plans.report import load_and_report
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.store import Store
from tests.support import (
    amounts,
    to_multiset,
    expected_history,
    get_file_mtimes,
    inject_null_amount,
    movement,
    make_raw_df,
)


def test_snapshot_failing_reconciliation_is_not_committed_or_reported(
    spark, store, output, monkeypatch
):
    inject_null_amount(monkeypatch, load, 13)
    raw_df = make_raw_df(
        spark, {snapshot_id: amounts(snapshot_id) for snapshot_id in (12, 13, 14)}
    )
    with pytest.raises(
        ReconciliationFailed, match="Snapshot 13 .*'missing': 1, 'surplus': 1"
    ):
        load_and_report(
            store, lambda target: load.merge_pending(target, raw_df), output
        )
    assert to_multiset(store.read().history()) == expected_history({12: amounts(12)})
    assert not output.editions()


def test_version_with_null_valid_from_is_not_committed(spark, store, monkeypatch):
    # Inject a synthetic fault that sets valid_from to null.
    original_extend = load.extend_history
    null_id = lit(None).cast("long")
    monkeypatch.setattr(
        load,
        "extend_history",
        lambda *args: original_extend(*args).withColumn("valid_from", null_id),
    )
    with pytest.raises(ReconciliationFailed, match="none of its snapshots"):
        load.merge_pending(store, make_raw_df(spark, {1: amounts(1)}))
    assert store.read().head is None


def test_load_audit_detects_all_failure_types(spark):
    raw_df = make_raw_df(spark, {7: amounts(1, 2, 3)})
    staged_df = stage(raw_df, MOVEMENTS)
    staged_df = staged_df.where("row_no = 0").union(staged_df.where("row_no = 0"))
    first, second, _ = (
        dict(zip(MOVEMENTS.history_types, row))
        for row in expected_history({7: amounts(1, 2, 3)})
    )
    versions_df = create_literal_df(
        spark, MOVEMENTS.history_types, [first | {"open_reason": None}, second, second]
    )
    reconciliation_df = checks.reconcile_snapshots(
        staged_df, versions_df, [7], MOVEMENTS.values
    )
    written_df = versions_df.selectExpr("*", "'open' AS part")
    audit_df = load_audit.audit_load(
        load_audit.count_received(raw_df),
        staged_df,
        written_df,
        reconciliation_df,
        MOVEMENTS,
    )
    assert audit_df.select(*load_audit.FAILURE_METRICS).first().asDict() == {
        "lost_in_staging": 1,
        "repeated_rows": 2,
        "repeated_versions": 1,
        "incomplete_versions": 1,
        "missing": 1,
        "surplus": 2,
    }


def test_reconciliation_flags_only_snapshots_spanned_by_corrupt_version(spark):
    snapshots = {
        snapshot_id: amounts(1, 1, *([2] if 6 <= snapshot_id < 17 else []))
        for snapshot_id in range(20)
    }
    versions = [
        dict(zip(MOVEMENTS.history_types, row)) for row in expected_history(snapshots)
    ]
    corrupt_df = create_literal_df(spark, MOVEMENTS.history_types, versions).replace(
        2, 3, "amount"
    )
    staged_df = stage(make_raw_df(spark, snapshots), MOVEMENTS)
    reconciliation_df = checks.reconcile_snapshots(
        staged_df, corrupt_df, list(snapshots), MOVEMENTS.values
    )
    assert to_multiset(reconciliation_df) == to_multiset(
        (snapshot_id, len(rows) - 2, len(rows) - 2)
        for snapshot_id, rows in snapshots.items()
    )


def test_load_aborts_on_concurrent_commit(spark, store):
    concurrent_commit = {"snapshot_id": 5, "load_id": "rival", "ends_load": True}
    options = load.LoadOptions(
        before_commit=lambda _: store.commit([concurrent_commit])
    )
    with pytest.raises(LoadError, match="Another job"):
        load.merge_pending(store, make_raw_df(spark, {1: amounts(1)}), options)
    assert [commit["snapshot_id"] for commit in store.read().commits] == [5]


def test_temporary_files_from_crashed_commit_are_ignored(store):
    store.commit([{"snapshot_id": 1, "load_id": "crashed"}])
    # Simulate a crash just before the ledger file is published by moving it under _temporary.
    (ledger_file,) = Path(store.path, "ledger").glob("*.parquet")
    task_dir = (
        ledger_file.parent / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    ledger_file.rename(task_dir / "part-00000.parquet")
    assert store.read().head is None

    store.commit([{"snapshot_id": 1, "load_id": "retry"}])
    assert [commit["load_id"] for commit in store.read().commits] == ["retry"]
    with pytest.raises(FileExistsError):
        store.commit([{"snapshot_id": 1, "load_id": "again"}])


def test_tagged_feed_is_merged_on_source_id_across_runs(spark, tmp_path):
    def make_rows(*pairs):
        return [movement(txn_id=txn_id, product=product) for txn_id, product in pairs]

    snapshots = {
        1: make_rows((7, "a"), (8, "x"), (8, "a"), (None, "a"), (9, "a")),
        2: make_rows((7, "b"), (9, "a")),
        3: make_rows((8, "a"), (9, "a"), (7, None)),
    }
    store = Store(spark, str(tmp_path), TAGGED_MOVEMENTS)
    raw_df = make_raw_df(spark, snapshots, TAGGED_MOVEMENTS)
    assert load.merge_pending(store, raw_df, load.LoadOptions(batch_size=2)) == [
        1,
        2,
        3,
    ]

    columns = [
        "txn_id",
        "version",
        "product",
        "valid_from",
        "source_row",
        "open_reason",
        "valid_to",
        "close_reason",
    ]
    assert to_multiset(store.read().history().select(*columns)) == to_multiset(
        [
            (7, 1, "a", 1, 0, "NEW", 2, "CORRECTED"),
            (7, 2, "b", 2, 0, "CORRECTED", 3, "CORRECTED"),
            (7, 3, None, 3, 2, "CORRECTED", None, None),
            (8, 1, "a", 1, 2, "NEW", 2, "DELETED"),
            (8, 2, "a", 3, 0, "NEW", None, None),
            (9, 1, "a", 1, 4, "NEW", None, None),
        ]
    )
    quarantined_df = store.read().set_aside().select("row_no", "set_aside_reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(1, "REPEATED_ID"), (3, "NULL_ID")]
    )
    mtimes_before = get_file_mtimes(Path(store.path))
    assert (
        load.merge_pending(store, raw_df) == []
        and get_file_mtimes(Path(store.path)) == mtimes_before
    )
