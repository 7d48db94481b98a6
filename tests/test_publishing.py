from datetime import date
from unittest.mock import Mock

import pytest

from snaptrail.errors import ReconciliationFailed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.skew import shuffle_partitions
from snaptrail.plans import announced_dates, publish
from snaptrail.queries.common import read_current
from snaptrail.session import with_settings
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df
from tests.support import (
    amounts,
    to_multiset,
    executed_plan,
    movement,
    make_raw_df,
    capture_job_metrics,
)


def test_failed_publish_keeps_previous_version(spark, output, monkeypatch):
    with pytest.raises(FileNotFoundError):
        output.latest()
    publish.publish_staged(make_raw_df(spark, {1: amounts(1)}), MOVEMENTS, output)
    monkeypatch.setattr(
        publish, "stage", lambda raw_df, feed: raw_df.where("row_no > 0")
    )
    with pytest.raises(ReconciliationFailed, match="3 raw and 2 staged"):
        publish.publish_staged(
            make_raw_df(spark, {2: amounts(1, 2, 3)}), MOVEMENTS, output
        )
    assert to_multiset(output.read("staged").select("snapshot_id")) == to_multiset(
        [[1]]
    )


def test_publish_current_replaces_previous_state_without_stale_partitions(
    spark, odd_tables, output
):
    current_df = read_current(spark, odd_tables)
    publish.publish_current(current_df, "movement_date", output)
    single_date_df = output.read("current").where("movement_date = '2024-01-31'")
    assert "PartitionFilters: [isnotnull(movement_date" in executed_plan(single_date_df)
    for subset_df in (current_df.where("movement_date IS NULL"), current_df.limit(0)):
        publish.publish_current(subset_df, "movement_date", output)
        assert (
            to_multiset(output.read("current")) == to_multiset(subset_df)
            and output.read("current").dtypes == current_df.dtypes
        )


def test_unannounced_date_partitions_are_pruned(spark, output, tmp_path):
    days = ["2024-01-01", "2024-01-02", None]
    raw_df = make_raw_df(
        spark,
        {
            snapshot_id: [movement(date=day, amount=float(snapshot_id)) for day in days]
            for snapshot_id in (1, 2, 3)
        },
    )
    announced_date = date(2024, 1, 1)
    notices_df = create_literal_df(
        spark,
        announced_dates.NOTICE_TYPES,
        [{"snapshot_id": 2, "movement_date": announced_date}],
    )
    expected = to_multiset(
        [
            (2, 0, 0, "CORRECTED", announced_date),
            (2, 2, 2, "CORRECTED", None),
            (3, 2, 2, "CORRECTED", None),
        ]
    )
    staged = announced_dates.stage_by_date(raw_df, output)

    # Corrupt the unannounced partition's files so that any attempt to read them fails.
    unannounced_files = list(tmp_path.rglob("movement_date=2024-01-02/*.parquet"))
    for file in unannounced_files:
        file.write_bytes(b"?" * file.stat().st_size)
    unmatched_notices_df = spark.range(25_000).selectExpr(
        "2L", "date_add(DATE'1900-01-01', int(id))"
    )
    for input_notices_df in (notices_df, notices_df.union(unmatched_notices_df)):
        assert (
            unannounced_files
            and to_multiset(
                announced_dates.diff_announced(staged, input_notices_df, [1, 2, 3])
            )
            == expected
        )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
    outer_table = scratch.save(spark.range(3))
    with scratch.scope():
        assert scratch.save(spark.range(5)).rows == 5
    assert [str(path) for path in tmp_path.glob("*/*")] == [
        outer_table.path
    ] and outer_table.frame.count() == 3


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(cluster_session)


def test_isolated_session_inherits_settings_without_modifying_parent(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
    df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "77"})
    assert scratch.save(df).path.startswith(str(tmp_path))
    assert shuffle_partitions(df.sparkSession) == 77 != shuffle_partitions(spark)


@pytest.mark.parametrize("job", [publish.publish_staged, publish.publish_flagged_rows])
def test_snapshots_are_published_without_sorting(spark, output, job):
    with capture_job_metrics(spark) as metrics:
        published_df = job(
            make_raw_df(spark, {1: amounts(0, -1), 2: amounts(0)}), MOVEMENTS, output
        )
    assert metrics.plans and not any("Sort" in plan for plan in metrics.plans)
    assert to_multiset(published_df.select("snapshot_id", "row_no")) == to_multiset(
        [(1, 0), (1, 1), (2, 0)]
    )
