"""Tests for the change feed, late-arriving snapshot replay, and the cutover to source transaction ids."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from snaptrail.cli import main
from snaptrail.errors import ReconciliationFailed, SnapshotRejected
from snaptrail.movements import IDENTIFIED_MOVEMENTS, MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.plans.cut_over import attach_ids
from snaptrail.plans.ingest import ingest, replay_late
from snaptrail.plans.load import LoadOptions, merge_pending
from snaptrail.plans.maintenance import verify_store
from snaptrail.queries import loads
from snaptrail.sources.frames import read_table
from snaptrail.sources.snapshot_folder import SnapshotFolder
from tests import model
from tests.support import (
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    write_snapshot_files,
    expected_history,
    get_file_mtimes,
    movement,
    make_raw_df,
)

SNAPSHOTS = generate_high_churn_snapshots(seed=11, ids=(1, 2, 4, 5, 7))


def expected_changes(history, after_snapshot_id=-1):
    for (
        record_id,
        version,
        *values,
        valid_from,
        source_row,
        open_reason,
        valid_to,
        close_reason,
        _,
    ) in history:
        for snapshot_id, action, reason in (
            (valid_from, "OPEN", open_reason),
            (valid_to, "CLOSE", close_reason),
        ):
            if snapshot_id is not None and snapshot_id > after_snapshot_id:
                yield snapshot_id, action, record_id, version, reason, source_row, *values


def test_time_travel_and_change_feed_across_loads_and_after_compaction(spark, store):
    merge_pending(store, make_raw_df(spark, SNAPSHOTS), LoadOptions(batch_size=2))
    compacted_store = replace(store, path=f"{store.path}-compact")
    assert main(["compact", store.path, compacted_store.path], spark) == 0
    changes = list(expected_changes(expected_history(SNAPSHOTS)))
    for state in (store.read(), compacted_store.read()):
        for as_of_id in SNAPSHOTS:
            snapshots = {
                snapshot_id: rows
                for snapshot_id, rows in SNAPSHOTS.items()
                if snapshot_id <= as_of_id
            }
            assert to_multiset(state.through(as_of_id).history()) == expected_history(
                snapshots
            )
            actual_df = state.changes(as_of_id).drop("content_hash", "key_hash")
            assert to_multiset(actual_df) == to_multiset(
                change for change in changes if change[0] == as_of_id
            )
    assert (
        len({Path(file).parts[-3] for file in store.read().changes(4).inputFiles()})
        == 1
    )


def test_change_feed_matches_diff_between_old_and_new_history(spark, odd_tables):
    initial_history = [
        row.asDict()
        for row in read_table(spark, odd_tables, "movement_history").collect()
    ]
    head = max(
        max(version["valid_from"], version["valid_to"] or 0)
        for version in initial_history
    )
    snapshots = model.clean_snapshots(
        read_table(spark, odd_tables, "raw_movements").collect()
    )
    history = model.replay(
        {
            snapshot_id: rows
            for snapshot_id, rows in snapshots.items()
            if snapshot_id > head
        },
        initial_history,
    )
    change_feed = loads.history_change_feed(spark, odd_tables).collect()
    assert to_multiset(row[:-2] for row in change_feed) == to_multiset(
        expected_changes(history, head)
    )
    for hash_column, columns in (
        ("content_hash", MOVEMENTS.values),
        ("key_hash", MOVEMENTS.key),
    ):
        pairs = {
            (row[hash_column], tuple(row[name] for name in columns))
            for row in change_feed
        }
        assert len(pairs) == len(dict(pairs)) == len({values for _, values in pairs})


def test_late_snapshot_replay_is_atomic_and_idempotent(spark, store, inbox, tmp_path):
    def interrupt_last_commit(snapshot_id):
        if snapshot_id == 5:
            raise KeyboardInterrupt

    on_time = {snapshot_id: SNAPSHOTS[snapshot_id] for snapshot_id in (1, 4, 5)}
    write_snapshot_files(inbox, on_time)
    write_snapshot_files(tmp_path, {2: SNAPSHOTS[2]})
    ingest(str(inbox), store)
    late_path = str(tmp_path / MOVEMENTS.file_name(2))
    initial_state = store.read()
    with pytest.raises(KeyboardInterrupt):
        replay_late(late_path, store, LoadOptions(before_commit=interrupt_last_commit))
    assert store.read() == initial_state

    old_keys = {
        (version[10], version[11]): version[:2] for version in expected_history(on_time)
    }
    expected = [
        (*row, *old_keys.get(row[10:12], (None, None)))
        for row in expected_history(on_time | {2: SNAPSHOTS[2]})
    ]
    assert to_multiset(
        replay_late(late_path, store, LoadOptions(batch_size=2))
    ) == to_multiset(expected)
    assert (
        store.read().commits[0] == initial_state.commits[0]
        and verify_store(store.read()).where("passed").count() == 4
    )
    mtimes = get_file_mtimes(Path(store.path))
    assert (
        main(["replay", late_path, store.path], spark) == 0
        and get_file_mtimes(Path(store.path)) == mtimes
    )

    write_snapshot_files(inbox, SNAPSHOTS)
    assert [result.status for result in ingest(str(inbox), store)] == [
        "SKIPPED"
    ] * 4 + ["LOADED"]
    assert to_multiset(store.read().history()) == expected_history(SNAPSHOTS)
    write_snapshot_files(tmp_path, {2: amounts(1)})
    with pytest.raises(SnapshotRejected):
        replay_late(late_path, store)


def make_snapshots_with_txn_ids():
    """Build low-cardinality snapshots whose transaction ids are often null, duplicated, reassigned or replaced."""
    rng = random.Random(3)

    def sample_movement(index):
        txn_id = rng.choice([None, index, index, index, rng.randrange(40)])
        return movement(
            txn_id=txn_id,
            product=rng.choice("abcdefgh"),
            amount=float(rng.randrange(3)),
        )

    rows, snapshots = list(map(sample_movement, range(40))), {}
    for snapshot_id in (3, 5, 6, 9):
        rows = [
            sample_movement(index) if rng.random() < 0.25 else row
            for index, row in enumerate(rows)
        ]
        snapshots[snapshot_id] = rng.sample(rows, 36)
    return snapshots


@pytest.mark.parametrize("tables", ["made up", "one snapshot", "none", "sample"])
def test_matching_switches_to_transaction_ids_at_second_snapshot(
    spark, data_root, tmp_path, tables
):
    folder = f"{data_root}/sf0.001" if tables == "sample" else str(tmp_path)
    if tables != "sample":
        snapshots = dict(
            list(make_snapshots_with_txn_ids().items())[
                : {"made up": 4, "one snapshot": 1, "none": 0}[tables]
            ]
        )
        make_raw_df(spark, snapshots, TAGGED_MOVEMENTS).write.parquet(
            f"{folder}/tagged_movements.parquet"
        )
    expected = model.replay_with_cut_over(
        read_table(spark, folder, "tagged_movements").collect()
    )
    assert to_multiset(loads.adopt_transaction_ids(spark, folder)) == to_multiset(
        expected
    )


def test_cutover_reports_null_or_duplicate_ids_and_rejects_mismatched_rows(
    spark, store, inbox
):
    rows = [movement(txn_id=txn_id) for txn_id in (7, 8, 8, None)]
    tagged_df = make_raw_df(spark, {1: rows[:2], 2: rows}, TAGGED_MOVEMENTS)
    merge_pending(store, tagged_df)
    target = replace(store, path=f"{store.path}-ids", feed=IDENTIFIED_MOVEMENTS)
    with pytest.raises(ReconciliationFailed):
        attach_ids(store.read(), tagged_df.replace(100.0, 5.0, "amount"), target)
    assert target.read().head is None
    assert to_multiset(attach_ids(store.read(), tagged_df, target)) == to_multiset(
        [(2, 1, 8, 2), (3, 1, 8, 2), (4, 1, None, 1)]
    )

    SnapshotFolder(spark, str(inbox), TAGGED_MOVEMENTS).write(
        2, tagged_df.where("snapshot_id = 2"), ["row_no"]
    )
    assert main(["adopt-ids", str(inbox), store.path, f"{target.path}-2"], spark) == 0
    assert main(["verify", f"{target.path}-2", "--feed", "identified"], spark) == 0
