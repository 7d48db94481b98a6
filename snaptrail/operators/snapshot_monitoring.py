"""Monitor consecutive movement snapshots for late-arriving rows, segment drops and incorrect change notices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from snaptrail.functions.measures import sum_expressions
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, timeline
from snaptrail.operators.staging import clean, stage


def changes_by_date(raw: DataFrame) -> DataFrame:
    """Count the outcomes of each snapshot diff by business date. Null dates form their own group."""
    ids = timeline.collect_snapshot_ids(raw)
    match_counts = diff.count_content_matches(
        stage(raw, MOVEMENTS), ["movement_date", "key_hash", "content_hash"], ids
    )
    return diff.count_outcomes(
        timeline.exclude_first_snapshot(match_counts, ids), ["movement_date"]
    )


def count_late_arrivals(raw: DataFrame) -> DataFrame:
    """Count each snapshot's new rows dated on or before the previous snapshot's latest business date."""
    in_previous = "unchanged + corrected + deleted + deleted_ambiguous > 0"
    # Window partitions are small: each snapshot has one row per calendar day at this point.
    previous_max_date = expr(f"max(IF({in_previous}, movement_date, NULL))").over(
        Window.partitionBy("snapshot_id")
    )
    is_late = "arrived > 0 AND movement_date <= previous_latest_date"
    return (
        changes_by_date(raw)
        .withColumns(
            {
                "previous_latest_date": previous_max_date,
                "arrived": expr("new + new_ambiguous"),
            }
        )
        .groupBy("snapshot_id", "previous_latest_date")
        .agg(
            expr("sum(arrived) AS new_rows"),
            expr("sum(IF(movement_date IS NULL, arrived, 0)) AS undated_rows"),
            expr(f"sum(IF({is_late}, arrived, 0)) AS late_rows"),
            expr(
                f"max(IF({is_late}, datediff(previous_latest_date, movement_date), NULL)) AS max_days_late"
            ),
        )
    )


def detect_segment_drops(
    raw: DataFrame, columns: Sequence[str], min_rows: int = 10, min_ratio: float = 0.5
) -> DataFrame:
    """Find segments that had at least ``min_rows`` rows and then fell below ``min_ratio`` of that count.

    A segment is one value of a string column. A drop can indicate a partial delivery, which would
    be recorded as a mass deletion if loaded.
    """
    segment_counts = (
        clean(raw, MOVEMENTS)
        .unpivot("snapshot_id", list(columns), "column_name", "segment")
        .groupBy("snapshot_id", "column_name", "segment")
        .count()
    )
    return (
        timeline.explode_comparison_sides(
            timeline.with_next_snapshot_id(
                segment_counts, timeline.collect_snapshot_ids(raw)
            )
        )
        .groupBy("snapshot_id", "column_name", "segment")
        .agg(
            *sum_expressions(
                previous_rows="IF(is_new, 0, count)", row_count="IF(is_new, count, 0)"
            )
        )
        .where(
            f"previous_rows >= {min_rows} AND row_count < {min_ratio} * previous_rows"
        )
    )


def verify_notices(raw: DataFrame, notices: DataFrame) -> DataFrame:
    """Reconcile the dates that actually changed against the source's change notices."""
    ids = timeline.collect_snapshot_ids(raw)
    match_counts = diff.count_content_matches(
        stage(raw, MOVEMENTS), ["movement_date", "content_hash"], ids
    )
    observed = match_counts.selectExpr(
        "snapshot_id", "movement_date", "new_left", "old_left", "false AS announced"
    )
    announced = notices.selectExpr("snapshot_id", "movement_date", "0L", "0L", "true")
    status = """
        CASE WHEN movement_date IS NULL THEN NULL
             WHEN sum(new_left + old_left) > 0 THEN IF(any(announced), 'CONFIRMED', 'MISSED')
             WHEN any(announced) THEN 'NEEDLESS'
        END"""
    return (
        observed.union(announced)
        .where(col("snapshot_id").isin(ids[1:]))
        .groupBy("snapshot_id", "movement_date")
        .agg(
            *sum_expressions(rows_added="new_left", rows_removed="old_left"),
            expr(f"{status} AS status"),
        )
        .where("status IS NOT NULL")
    )
