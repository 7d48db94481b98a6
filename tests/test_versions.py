from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, history_parts, timeline, versions
from snaptrail.operators.staging import stage, with_fingerprints
from snaptrail.plans.load import merge_pending
from snaptrail.sources.frames import create_literal_df
from tests.support import (
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    expected_history,
    make_raw_df,
)


def extend(spark, snapshots, stored_versions=()):
    """Apply all snapshots to the stored versions in a single pass and return the resulting history."""
    snapshot_ids = sorted(snapshots)
    history_df = create_literal_df(spark, MOVEMENTS.history_types, stored_versions)
    open_versions_df = history_df.where("is_current").selectExpr(
        "*", f"{snapshot_ids[0]}L AS next_snapshot_id"
    )
    staged_df = timeline.with_next_snapshot_id(
        stage(make_raw_df(spark, snapshots), MOVEMENTS), snapshot_ids
    )
    assign_ids = versions.make_id_assigner(
        max((version["record_id"] for version in stored_versions), default=0)
    )
    changes_df = versions.extend_history(
        with_fingerprints(open_versions_df, MOVEMENTS), staged_df, MOVEMENTS, assign_ids
    )
    return changes_df.select(*history_df.columns).union(
        history_parts.filter_open_versions(history_df, changes_df, MOVEMENTS)
    )


def collect_validity_intervals(history_df):
    return to_multiset(
        history_df.selectExpr(
            "record_id", "version", "int(amount)", "valid_from", "valid_to"
        )
    )


def test_record_id_is_stable_across_corrections_but_changes_on_reinsert(spark):
    history_df = extend(
        spark,
        {0: amounts(100), 1: amounts(150), 2: amounts(100), 3: [], 4: amounts(100)},
    )
    assert collect_validity_intervals(history_df) == to_multiset(
        [(1, 1, 100, 0, 1), (1, 2, 150, 1, 2), (1, 3, 100, 2, 3), (2, 1, 100, 4, None)]
    )


def test_lowest_record_id_is_matched_first_even_if_it_became_a_duplicate_last(spark):
    history_df = extend(spark, {0: amounts(1, 2), 1: amounts(2, 2), 2: amounts(2, 3)})
    assert collect_validity_intervals(history_df) == to_multiset(
        [(1, 1, 1, 0, 1), (1, 2, 2, 1, None), (2, 1, 2, 0, 2), (2, 2, 3, 2, None)]
    )


def test_single_pass_matches_applying_snapshots_sequentially(spark):
    snapshots = generate_high_churn_snapshots(seed=5, clients=300, ids=range(9))
    assert to_multiset(extend(spark, snapshots)) == expected_history(snapshots)


def test_single_pass_extends_stored_history(spark, either_path):
    snapshots = generate_high_churn_snapshots(seed=8, clients=40)
    earlier_snapshots = {
        snapshot_id: snapshots.pop(snapshot_id) for snapshot_id in (0, 1, 2)
    }
    stored_versions = [
        dict(zip(MOVEMENTS.history_types, version))
        for version in expected_history(earlier_snapshots)
    ]
    assert to_multiset(extend(spark, snapshots, stored_versions)) == expected_history(
        earlier_snapshots | snapshots
    )


def test_only_changed_keys_are_classified(spark, store, monkeypatch):
    unchanged_rows = [
        row | {"id_cliente": f"C-{i}"} for i, row in enumerate(amounts(*range(50)))
    ]
    snapshots = {1: unchanged_rows + amounts(1), 2: unchanged_rows + amounts(2)}
    merge_pending(store, make_raw_df(spark, {1: snapshots[1]}))
    original_judge, input_counts = diff.judge, []
    monkeypatch.setattr(
        diff,
        "judge",
        lambda df, *args: input_counts.append(df.count()) or original_judge(df, *args),
    )
    merge_pending(store, make_raw_df(spark, snapshots))
    assert to_multiset(store.read().history()) == expected_history(snapshots)
    assert input_counts == [3]
