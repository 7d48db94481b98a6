import pytest

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import change_analysis, diff
from snaptrail.operators.skew import TASK_ROWS_SETTING, shuffle_partitions
from snaptrail.plans import load, maintenance
from snaptrail.session import TASK_BYTES
from tests.support import (
    amounts,
    to_multiset,
    expected_history,
    movement,
    make_raw_df,
    capture_job_metrics,
)


def max_avg_shuffle_rows_per_task(metrics):
    """Return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in metrics.stages
    )


def test_load_tunes_partition_sizes_without_modifying_parent_session(
    spark, store, configure, monkeypatch
):
    def get_partition_settings(session):
        return shuffle_partitions(session), session.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )

    def spy_extend_history(open_versions_df, staged_df, *args):
        observed_settings.append(get_partition_settings(staged_df.sparkSession))
        return original_extend_history(open_versions_df, staged_df, *args)

    configure({TASK_ROWS_SETTING: "10"})
    original_extend_history = load.extend_history
    observed_settings = []
    initial_settings = get_partition_settings(spark)
    monkeypatch.setattr(load, "extend_history", spy_extend_history)
    snapshots = {1: amounts(*range(35)), 2: amounts(*range(1, 36))}
    load.merge_pending(store, make_raw_df(spark, snapshots))
    assert to_multiset(store.read().history()) == expected_history(snapshots)
    assert (
        observed_settings == [(7, str(TASK_BYTES))]
        and get_partition_settings(spark) == initial_settings
    )


@pytest.mark.parametrize(
    "job", [change_analysis.infer_corrections, diff.summarize_changes]
)
def test_duplicates_are_counted_in_tasks_of_bounded_size(
    spark, configure, either_path, job
):
    unchanged_rows = [movement(id_cliente=f"C-{i}") for i in range(300)]
    snapshots = {
        snapshot_id: unchanged_rows + amounts(0, 0, 0, snapshot_id + 1)
        for snapshot_id in range(10)
    }
    raw_df = make_raw_df(spark, snapshots)
    single_task_result = to_multiset(job(raw_df, MOVEMENTS))
    configure({TASK_ROWS_SETTING: "250"})
    result_df = job(raw_df, MOVEMENTS)
    with capture_job_metrics(spark) as metrics:
        assert (
            to_multiset(result_df) == single_task_result
            and len(single_task_result) >= 9
        )
    count_stage = max(metrics.stages, key=lambda stage: stage.shuffleReadRecords())
    assert (
        count_stage.numTasks() >= 13
        and count_stage.shuffleReadRecords() < 400 * count_stage.numTasks()
    )


def test_verify_store_uses_small_input_splits(spark, store, monkeypatch):
    def count_tasks():
        with capture_job_metrics(spark) as metrics:
            results_df = maintenance.verify_store(store.read())
            assert results_df.sparkSession is spark and [
                row.passed for row in results_df.collect()
            ] == [True]
        return sum(stage.numTasks() for stage in metrics.stages)

    load.merge_pending(store, make_raw_df(spark, {1: amounts(1, 2)}))
    baseline_task_count = count_tasks()
    monkeypatch.setattr("snaptrail.session.TASK_BYTES", 2000)
    assert count_tasks() > baseline_task_count
