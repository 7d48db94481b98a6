"""Extend an SCD Type 2 history using the source's record id, without inferring matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, when

from snaptrail.feed import Feed
from snaptrail.operators.versions import IS_STORED, STORED, apply_changes
from snaptrail.outcomes import CORRECTED, DELETED, NEW

NULL_ID = "NULL_ID"
REPEATED_ID = "REPEATED_ID"


def find_rows_to_quarantine(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return null-id rows and all but the last row per snapshot and id, each with a ``set_aside_reason``."""
    last_rows = (
        staged.where(f"{feed.source_id} IS NOT NULL")
        .groupBy("snapshot_id", feed.source_id)
        .agg(expr("max(row_no) AS row_no"))
    )
    return staged.join(last_rows, ["row_no", "snapshot_id"], "left_anti").selectExpr(
        "*",
        f"IF({feed.source_id} IS NULL, '{NULL_ID}', '{REPEATED_ID}') AS set_aside_reason",
    )


def extend_keyed_history(
    open_versions: DataFrame, closed_versions: DataFrame, rows: DataFrame, feed: Feed
) -> DataFrame:
    """Return the open versions that the snapshots close and the new ones they open, each with its ``part``.

    ``rows`` are staged rows with unique ids per snapshot. Both they and the open versions must have
    ``next_snapshot_id``. The closed versions are used to resume version numbering for reinserted ids.
    """
    record_id = feed.record_id
    incoming = rows.select(
        record_id, "snapshot_id", "next_snapshot_id", "content_hash", "row_no"
    )
    stored = open_versions.selectExpr(
        record_id,
        f"{STORED}L AS snapshot_id",
        "next_snapshot_id",
        "content_hash",
        "version",
    )
    deleted = (
        closed_versions.where(f"close_reason IS DISTINCT FROM '{CORRECTED}'")
        .groupBy(record_id)
        .agg(expr("max(version) AS version"))
        .selectExpr("*", f"{STORED - 1}L AS snapshot_id")
    )
    observations = incoming.unionByName(stored, allowMissingColumns=True).unionByName(
        deleted, allowMissingColumns=True
    )
    intervals = _build_validity_intervals(observations, record_id)
    return apply_changes(
        open_versions,
        rows,
        intervals.where(f"valid_from > {STORED}"),
        intervals.where(IS_STORED),
        feed,
    )


def _build_validity_intervals(observations: DataFrame, record_id: str) -> DataFrame:
    """Collapse consecutive snapshots in which an id has the same content into one row (gaps and islands).

    An id has at most one row per snapshot, so window size is bounded by the number of snapshots.
    """
    record_window = Window.partitionBy(record_id).orderBy("snapshot_id")
    in_previous_snapshot = (
        lag("next_snapshot_id").over(record_window).eqNullSafe(col("snapshot_id"))
    )
    in_next_snapshot = (
        lead("snapshot_id").over(record_window).eqNullSafe(col("next_snapshot_id"))
    )
    has_changed = lag("content_hash").over(record_window) != col("content_hash")
    will_change = lead("content_hash").over(record_window) != col("content_hash")
    boundaries = observations.withColumns(
        {
            "open_reason": when(~in_previous_snapshot, NEW).when(
                has_changed, CORRECTED
            ),
            "close_reason": when(~in_next_snapshot, DELETED).when(
                will_change, CORRECTED
            ),
        }
    ).where("open_reason IS NOT NULL OR close_reason IS NOT NULL")

    last_stored_version = coalesce(F.max("version").over(record_window), lit(0))
    new_version_count = expr(
        f"count(IF(snapshot_id > {STORED}, open_reason, NULL))"
    ).over(record_window)
    # Only the first and last rows of each interval remain, so it ends on this row or the next.
    interval_end = expr(
        "IF(close_reason IS NULL, NULL, struct(next_snapshot_id AS valid_to, close_reason))"
    )
    versioned = boundaries.withColumns(
        {
            "version": (last_stored_version + new_version_count).cast("int"),
            "ending": coalesce(interval_end, lead(interval_end).over(record_window)),
        }
    )
    return versioned.where("open_reason IS NOT NULL").selectExpr(
        record_id,
        "version",
        "snapshot_id AS valid_from",
        "row_no AS source_row",
        "open_reason",
        "ending.*",
    )
