import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import count, count_if, lit

from snaptrail.errors import LoadError
from snaptrail.functions.measures import flow_totals
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.admission import filter_snapshot_files
from snaptrail.operators.skew import shuffle_partitions
from snaptrail.operators.staging import count_flags, stage
from snaptrail.queries.common import read_history, read_raw
from snaptrail.sources.frames import create_literal_df, read_table
from snaptrail.streaming import batches
from snaptrail.streaming.batches import BatchTable, read_parquet_stream
from snaptrail.streaming.current_state import CurrentStateStream
from snaptrail.streaming.daily_flows import DailyFlowsStream
from snaptrail.streaming.file_admission import FILE_TYPES, FileAdmissionStream
from snaptrail.streaming.ingest import IngestStream
from snaptrail.streaming.staging import StagingStream
from tests.support import (
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    executed_plan,
    expected_history,
    make_raw_rows,
)


@pytest.fixture
def feed_in(spark, tmp_path):
    """Return a helper that feeds batches to a stream, restarting it and replaying the previous batch each time."""
    input_dir = tmp_path / "inbox"

    def run_batches(stream, column_types, *input_batches):
        for batch in input_batches:
            create_literal_df(spark, column_types, batch).write.mode("append").parquet(
                str(input_dir)
            )
            # Delete the checkpoint's latest commit file to simulate a crash just before the commit.
            for commits_dir in (tmp_path / "stream").rglob("commits"):
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                    (commits_dir / name).unlink(missing_ok=True)
            for query in stream.start(
                read_parquet_stream(spark, str(input_dir), column_types)
            ):
                query.awaitTermination()

    return run_batches


def shuffle_and_split(df):
    rows = [row.asDict() for row in df.collect()]
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


def test_rows_are_staged_and_counted_exactly_once(spark, odd_tables, tmp_path, feed_in):
    raw_df = read_raw(spark, odd_tables)
    stream = StagingStream(spark, str(tmp_path / "stream"))
    feed_in(stream, MOVEMENTS.raw_types, *shuffle_and_split(raw_df))
    staged_df = stage(raw_df, MOVEMENTS).select(*MOVEMENTS.staged_types)
    assert to_multiset(stream.staged()) == to_multiset(staged_df)
    assert to_multiset(stream.counts()) == to_multiset(
        count_flags(staged_df, MOVEMENTS)
    )


def test_daily_flows_count_rows_exactly_once_including_late_data(
    spark, odd_tables, tmp_path, feed_in
):
    raw_df = read_raw(spark, odd_tables)
    stream = DailyFlowsStream(spark, str(tmp_path / "stream"))
    feed_in(stream, MOVEMENTS.raw_types, *shuffle_and_split(raw_df))
    daily_groups = stage(raw_df, MOVEMENTS).groupBy("snapshot_id", "movement_date")
    assert to_multiset(stream.totals()) == to_multiset(
        daily_groups.agg(
            count("*"), count_if("flag_null_amount"), *flow_totals().values()
        )
    )


def test_current_state_uses_latest_version_regardless_of_arrival_order(
    spark, odd_tables, tmp_path, feed_in
):
    history_df = read_history(spark, odd_tables)
    stream = CurrentStateStream(spark, str(tmp_path / "stream"))
    feed_in(stream, MOVEMENTS.history_types, *shuffle_and_split(history_df))
    latest_versions = {
        row.record_id: row for row in history_df.orderBy("version").collect()
    }
    assert to_multiset(stream.current()) == to_multiset(
        row[:10] for row in latest_versions.values() if row.is_current
    )


def test_file_admission_evaluates_files_in_arrival_order(
    spark, either_path, odd_tables, tmp_path, feed_in
):
    files_df = read_table(spark, odd_tables, "landing_files").orderBy(
        "arrived_at", "file_id"
    )
    accepted_by_folder = defaultdict(dict)
    expected = []
    for file in filter_snapshot_files(files_df, MOVEMENTS).collect():
        accepted = accepted_by_folder[file.folder]
        if file.snapshot_id in accepted:
            action = (
                "SKIP"
                if accepted[file.snapshot_id] == file.content
                else "REJECT_CHANGED"
            )
        elif file.snapshot_id < max(accepted, default=0):
            action = "REJECT_LATE"
        else:
            action, accepted[file.snapshot_id] = "LOAD", file.content
        expected.append((file.file_id, action))

    rows = [row.asDict() for row in files_df.collect()]
    stream = FileAdmissionStream(spark, str(tmp_path / "stream"))
    feed_in(stream, FILE_TYPES, rows[:100], rows[100:])
    assert to_multiset(stream.decisions().select("file_id", "action")) == to_multiset(
        expected
    )


def test_snapshot_is_loaded_only_when_complete(spark, store, tmp_path, feed_in):
    snapshots = generate_high_churn_snapshots(seed=6, ids=(1, 2, 3))
    rows = make_raw_rows(snapshots)
    stream = IngestStream(store, str(tmp_path / "stream"))
    feed_in(stream, MOVEMENTS.raw_types, rows[:20])
    assert store.read().head is None

    feed_in(stream, MOVEMENTS.raw_types, rows[20:-10], rows[-10:])
    assert to_multiset(store.read().history()) == expected_history(
        {snapshot_id: snapshots[snapshot_id] for snapshot_id in (1, 2)}
    )

    stream.finish()
    assert to_multiset(store.read().history()) == expected_history(snapshots)
    assert store.read().raw().count() == len(rows)
    with pytest.raises(LoadError, match="came after snapshot 3"):
        stream.apply(create_literal_df(spark, MOVEMENTS.raw_types, rows[:1]), 3)


def test_small_batches_are_merged_on_read_until_compaction(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), {"id": "bigint", "turn": "int"}, key=["id"], rank="turn"
    )
    for batch_id, (batch_size, expected_compactions) in enumerate(
        [(9000, 1), (10, 1), (8000, 2)]
    ):
        table.apply(spark.range(batch_size).withColumn("turn", lit(batch_id)), batch_id)
        table.apply(spark.range(1).withColumn("turn", lit(99)), batch_id)
        assert len(list(tmp_path.glob("*/merged"))) == expected_compactions
        assert table.read().selectExpr(
            "count(*)", f"count_if(turn = {batch_id})"
        ).first() == (9000, batch_size)


def test_small_upsert_does_not_shuffle_unaffected_rows(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "version": "int"},
        key=["id"],
        rank="version",
    )
    table.apply(
        spark.range(50_000).selectExpr("nullif(id, 9) AS id", "1 AS version"), 0
    )
    table.apply(
        spark.sql("VALUES (7L, 2), (NULL, 2), (8L, 0), (-1L, 1) AS batch(id, version)"),
        1,
    )
    merged_df = table.read()
    plan = executed_plan(merged_df)
    assert "Exchange" not in plan[: plan.index("LeftAnti")] and "LeftSemi" in plan
    assert merged_df.count() == 50_001 and to_multiset(
        merged_df.where("version != 1")
    ) == to_multiset([(7, 2), (None, 2)])


def test_starting_stream_does_not_modify_session_settings(
    spark, tmp_path, feed_in, configure, monkeypatch
):
    configure({batches.SHUFFLE_PARTITIONS: "50"})
    partition_counts = []
    original_start = batches.start
    monkeypatch.setattr(
        batches,
        "start",
        lambda *args: partition_counts.append(shuffle_partitions(spark))
        or original_start(*args),
    )
    feed_in(
        DailyFlowsStream(spark, str(tmp_path / "stream")),
        MOVEMENTS.raw_types,
        make_raw_rows({1: amounts(1)}),
    )
    assert (
        partition_counts == [50]
        and len(list(tmp_path.glob("stream/**/state/0/[0-9]*")))
        == batches.STATE_PARTITIONS
    )
