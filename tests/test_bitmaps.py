from snaptrail.movements import MOVEMENTS
from snaptrail.operators import timeline, versions
from snaptrail.operators.bitmaps import prefilter_by_bitmap
from snaptrail.operators.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING
from snaptrail.operators.staging import stage
from snaptrail.plans.load import merge_pending
from snaptrail.sources.frames import create_literal_df
from tests.support import to_multiset, movement, make_raw_df, capture_job_metrics

TYPES = {"day": "bigint", "number": "bigint"}
NUMBERS = [-(1 << 63), -1025, -64, -1, 0, 1, 63, 64, 1023, 1024, 1 << 40, (1 << 63) - 1]


def test_prefilter_removes_unmatched_rows_unless_bitmap_exceeds_broadcast_limit(
    spark, configure
):
    rows = [{"day": day, "number": number} for day in (1, 2) for number in NUMBERS]
    input_df, keys_df = (
        create_literal_df(spark, TYPES, data)
        for data in (rows, rows[:12:2] + rows[13::2])
    )
    assert to_multiset(
        prefilter_by_bitmap(input_df, keys_df.union(keys_df), "number", ["day"])
    ) == to_multiset(keys_df)
    configure({BROADCAST_ROWS_SETTING: "2"})
    assert to_multiset(
        prefilter_by_bitmap(input_df, keys_df, "number", ["day"])
    ) == to_multiset(input_df)


def test_unchanged_row_values_are_not_shuffled(spark, store, configure):
    rows = [movement(id_cliente=f"C-{i}") for i in range(500)]
    merge_pending(store, make_raw_df(spark, {1: [*rows, movement(amount=1.0)]}))
    configure({GROUP_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged_df = timeline.with_next_snapshot_id(
        stage(make_raw_df(spark, {2: [*rows, movement(amount=2.0)]}), MOVEMENTS), [2]
    )
    open_versions_df = (
        store.read().open_versions().selectExpr("*", "2L AS next_snapshot_id")
    )
    changes_df = versions.extend_history(
        open_versions_df, staged_df, MOVEMENTS, versions.make_id_assigner(501)
    )
    with capture_job_metrics(spark) as metrics:
        actual = to_multiset(
            changes_df.selectExpr("record_id", "version", "int(amount)", "part")
        )
    assert actual == to_multiset([(501, 1, 1, "ended"), (501, 2, 2, "open")])
    assert metrics.rows_shuffled < 10
