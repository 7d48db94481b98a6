"""Extend an SCD Type 2 history with any number of snapshots, for rows that have no source id.

The result is the same as applying the snapshots one by one, but needs only a single comparison:

1. Duplicate rows are numbered, and the k-th duplicate takes the k-th *occurrence slot* of its
   content hash. A version is a contiguous *validity interval* in one slot, and the comparison
   gives each interval's open and close reason.
2. An interval opened by a correction is traced back to its *origin*: the interval in which its
   record first appeared. All of this happens within a candidate key, and so within one shuffle.
3. Origins get consecutive record ids, which are propagated to their successors.

Duplicate open versions are ordered by record id. A correction that makes an old record a duplicate
of newer ones therefore changes which closes next; :func:`_resolve_collision` handles those cases.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, struct

from snaptrail.feed import Feed
from snaptrail.operators import diff
from snaptrail.operators.bitmaps import prefilter_by_bitmap
from snaptrail.operators.history_parts import CLOSED, ENDED, OPEN, stored_types
from snaptrail.operators.skew import (
    Windows,
    group_row_limit,
    skew_safe_join,
    apply_per_group,
    with_overall_position,
    with_position,
)
from snaptrail.operators.staging import stage, with_fingerprints
from snaptrail.outcomes import CORRECTED
from snaptrail.sources import scratch

# Stored open versions are treated as a snapshot that precedes all real ones, with their record ids
# as row numbers. This makes origins sort in the same order as record ids.
STORED = -1

ID_ORDER = ["valid_from", "source_row"]
CLOSE_COLUMNS = ["valid_to", "close_reason"]
IS_STORED = f"valid_from = {STORED}"
IS_SUCCESSOR = f"open_reason = '{CORRECTED}'"
HAS_SUCCESSOR = f"close_reason = '{CORRECTED}'"

# A key has at most one correction per snapshot, so these arrays stay small even for skewed keys.
CORRECTED_INTERVALS = f"collect_list(IF({HAS_SUCCESSOR}, struct(valid_to, valid_from, source_row, open_reason, span), NULL))"
# A collision: a corrected row became a duplicate of other rows, and one of them is closed later.
COLLISIONS = f"""collect_list(IF({IS_SUCCESSOR} AND occurrence > 1 AND valid_to IS NOT NULL,
    struct(valid_from AS moment, content_hash AS content), NULL))"""

AssignIds = Callable[[DataFrame], DataFrame]


def make_id_assigner(highest_record_id: int) -> AssignIds:
    """Return a function that assigns consecutive ids, by snapshot and row, after the highest id ever used."""

    def assign_ids(new_records: DataFrame) -> DataFrame:
        numbered = with_overall_position(new_records, ID_ORDER)
        return numbered.selectExpr(
            *new_records.columns, f"position + {highest_record_id} AS record_id"
        )

    return assign_ids


def make_per_feed_id_assigner(
    highest_ids: DataFrame, scope: Sequence[str]
) -> AssignIds:
    """Like :func:`make_id_assigner`, but per feed; ``highest_ids`` holds each ``highest_record_id``, if any."""

    def assign_ids(new_records: DataFrame) -> DataFrame:
        numbered = skew_safe_join(
            with_position(new_records, scope, ID_ORDER), highest_ids, scope
        )
        return numbered.selectExpr(
            *new_records.columns,
            "position + coalesce(highest_record_id, 0) AS record_id",
        )

    return assign_ids


def extend_history(
    open_versions: DataFrame,
    staged: DataFrame,
    feed: Feed,
    assign_ids: AssignIds,
    scope: Sequence[str] = (),
    max_rows: float = math.inf,
    mostly_stored: bool = False,
) -> DataFrame:
    """Return the open versions that the snapshots close and the versions they open, each with its ``part``.

    Both inputs carry fingerprints and ``next_snapshot_id``; for the open versions it is the first
    snapshot to apply. ``scope`` lists the columns that identify independent feeds, and ``max_rows``
    is an upper bound on the combined row count of both inputs, if known. ``mostly_stored`` hints that
    open versions make up about half of those rows, so it is worth filtering out unchanged keys early.
    """
    stored = open_versions.selectExpr(
        "*", f"{STORED}L AS snapshot_id", "record_id AS row_no"
    )
    rows = _select_trace_columns(stored, scope, "version").union(
        _select_trace_columns(staged, scope)
    )
    opened, closed = _trace_versions(rows, scope, assign_ids, max_rows, mostly_stored)
    return apply_changes(open_versions, staged, opened, closed, feed, scope, max_rows)


def trace_raw_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Derive record ids, versions and validity intervals from raw snapshots, without value columns or a store."""
    rows = diff.save_comparable(stage(raw, feed), "struct(row_no, 1 AS span)")
    opened, _ = _trace_versions(rows.frame, (), make_id_assigner(0), rows.rows)
    return opened


def apply_changes(
    open_versions: DataFrame,
    staged: DataFrame,
    opened: DataFrame,
    closed: DataFrame,
    feed: Feed,
    scope: Sequence[str] = (),
    max_rows: float = math.inf,
) -> DataFrame:
    """Build history rows for opened and closed versions. Value columns are shuffled only here, for those rows only."""
    version_key = [*scope, feed.record_id, "version"]
    values = staged.selectExpr(
        *scope, "snapshot_id AS valid_from", "row_no AS source_row", *feed.values
    )
    close_updates = closed.where("valid_to IS NOT NULL").selectExpr(
        *version_key, *CLOSE_COLUMNS, "false AS is_current"
    )
    if max_rows > group_row_limit(staged.sparkSession):
        values = prefilter_by_bitmap(
            values, opened, "source_row", ["valid_from", *scope]
        )
        open_versions = prefilter_by_bitmap(
            open_versions, close_updates, feed.record_id, scope
        )
    inserts = (
        opened.select(*version_key, *ID_ORDER, "open_reason", *CLOSE_COLUMNS)
        .join(values, ["source_row", "valid_from", *scope])
        .selectExpr(
            "*",
            "valid_to IS NULL AS is_current",
            f"IF(valid_to IS NULL, '{OPEN}', '{CLOSED}') AS part",
        )
    )
    updates = (
        open_versions.drop(*CLOSE_COLUMNS, "is_current")
        .join(close_updates, version_key)
        .withColumn("part", lit(ENDED))
    )
    columns = [*scope, *stored_types(feed), "part"]
    # Fingerprints are cheaper to recompute than to shuffle.
    return updates.select(*columns).union(
        with_fingerprints(inserts, feed).select(*columns)
    )


def _select_trace_columns(
    rows: DataFrame, scope: Sequence[str], span_sql: str = "1"
) -> DataFrame:
    """Select the columns needed for tracing. ``span`` is the number of versions that a row represents."""
    return diff.select_diff_columns(
        rows, f"struct(row_no, {span_sql} AS span)", [*scope, "next_snapshot_id"]
    )


def _trace_versions(
    rows: DataFrame,
    scope: Sequence[str],
    assign_ids: AssignIds,
    max_rows: float,
    mostly_stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals that the snapshots open and the stored ones they may close, with record ids."""
    key = [*diff.KEY, *scope]
    max_collisions = expr("max(array_size(intrusions))")
    saved = scratch.save_result(
        apply_per_group,
        rows,
        key,
        partial(_find_validity_intervals, key, mostly_stored),
        max_rows,
        passes=max_collisions,
    )
    intervals = saved.frame
    if not saved.rows:
        # Nothing changed. An explicit limit(0) lets the optimizer also prune the scans of value columns.
        empty_df = intervals.withColumn("record_id", col("source_row")).limit(0)
        return empty_df, empty_df
    if saved.measured["passes"]:
        # Materialize the colliding intervals: they are a small subset, and each pass reads them several times.
        colliding = scratch.save(intervals.where("intrusions IS NOT NULL"))
        for collision_index in range(saved.measured["passes"]):
            colliding = scratch.save_result(
                apply_per_group,
                colliding,
                key,
                partial(_resolve_collision, key, collision_index),
            )
        intervals = intervals.where("intrusions IS NULL").unionByName(colliding.frame)

    columns = [*scope, "version", *ID_ORDER, "open_reason", *CLOSE_COLUMNS]
    new_records = assign_ids(
        intervals.where(f"NOT ({IS_STORED} OR {IS_SUCCESSOR})").select(*columns)
    )
    origin_ids = new_records.where(HAS_SUCCESSOR).select(
        *scope, struct(*ID_ORDER).alias("origin"), "record_id"
    )
    successors = (
        intervals.where(IS_SUCCESSOR)
        .join(origin_ids, [*scope, "origin"], "left")
        .selectExpr(
            *columns,
            f"IF(origin.{IS_STORED}, origin.source_row, record_id) AS record_id",
        )
    )
    return new_records.union(successors), intervals.where(IS_STORED).withColumnRenamed(
        "source_row", "record_id"
    )


def _find_validity_intervals(
    key: Sequence[str], mostly_stored: bool, rows: DataFrame, windows: Windows
) -> DataFrame:
    """Return one row per affected interval, with its key's collisions in ``intrusions`` if they involve it."""
    unmatched = diff.match_identical_rows(rows, key, windows).where(
        "old_row IS NULL OR new_row IS NULL"
    )
    if mostly_stored:
        # Most keys then have only their stored versions, so drop them before the sorts below.
        with_last_change = windows.totals(
            unmatched, key, {"last_change": F.max("snapshot_id")}
        )
        unmatched = with_last_change.where(f"last_change != {STORED}")
    # Within an occurrence slot, open and close events alternate.
    slot_window = Window.partitionBy(*key, "content_hash", "occurrence").orderBy(
        "snapshot_id"
    )
    intervals = (
        diff.judge(unmatched, key, windows)
        .withColumns(
            {
                "valid_to": lead("snapshot_id").over(slot_window),
                "close_reason": lead("outcome").over(slot_window),
            }
        )
        .where("new_row IS NOT NULL")
        .selectExpr(
            *key,
            "content_hash",
            "occurrence",
            "snapshot_id AS valid_from",
            "new_row.row_no AS source_row",
            "new_row.span",
            "outcome AS open_reason",
            *CLOSE_COLUMNS,
        )
    )
    with_corrections = windows.totals(
        intervals,
        key,
        {"corrected": expr(CORRECTED_INTERVALS), "intrusions": expr(COLLISIONS)},
    )
    has_colliding_content = "array_contains(intrusions.content, content_hash)"
    needs_resolution = f"size(intrusions) > 0 AND ({has_colliding_content} OR {IS_SUCCESSOR} OR {HAS_SUCCESSOR})"
    return (
        _with_origins(with_corrections)
        .withColumn(
            "intrusions", expr(f"IF({needs_resolution}, sort_array(intrusions), NULL)")
        )
        .where(f"NOT {IS_STORED} OR valid_to IS NOT NULL OR intrusions IS NOT NULL")
        # Fingerprints would dominate the size of a saved row, and only collision resolution needs them.
        .withColumns(
            {
                name: expr(f"IF(intrusions IS NULL, NULL, {name})")
                for name in (*diff.KEY, "content_hash")
            }
        )
    )


def _with_origins(intervals: DataFrame) -> DataFrame:
    """Add ``origin`` and ``version`` by tracing back through the key's ``corrected`` intervals."""
    initial_sql = "struct(valid_from, source_row, open_reason, span)"
    trace_sql = f"""
        aggregate(sort_array(corrected, false), {initial_sql}, (reached, earlier) -> IF(
            reached.{IS_SUCCESSOR} AND earlier.valid_to = reached.valid_from,
            named_struct('valid_from', earlier.valid_from, 'source_row', earlier.source_row,
                         'open_reason', earlier.open_reason, 'span', reached.span + earlier.span),
            reached))"""
    return (
        intervals.withColumn(
            "first", expr(f"IF({IS_SUCCESSOR}, {trace_sql}, {initial_sql})")
        )
        .withColumns(
            {
                "origin": expr("struct(first.valid_from, first.source_row)"),
                "version": expr("first.span"),
            }
        )
        .drop("first", "corrected")
    )


def _resolve_collision(
    key: Sequence[str], number: int, intervals: DataFrame, windows: Windows
) -> DataFrame:
    """Resolve each key's collision at index ``number`` by reassigning its occurrence slots in origin order.

    When and why a slot closes does not depend on which record holds it, so the close columns stay
    with the slot. That can change the origins of later intervals, so collisions are resolved sequentially.
    """
    content_key = [*key, "content_hash"]
    collision = f"get(intrusions, {number})"
    in_collision = f"""(content_hash = {collision}.content AND valid_from <= {collision}.moment
        AND (valid_to IS NULL OR valid_to > {collision}.moment)) IS TRUE"""
    slots = intervals.where(in_collision).select(
        *content_key, "occurrence", *CLOSE_COLUMNS
    )
    ranked = windows.position(
        intervals.where(in_collision).drop("occurrence", *CLOSE_COLUMNS),
        content_key,
        ["origin"],
        "occurrence",
    )
    reassigned = intervals.where(f"NOT {in_collision}").unionByName(
        ranked.join(slots, [*content_key, "occurrence"])
    )
    return _with_origins(
        windows.totals(reassigned, key, {"corrected": expr(CORRECTED_INTERVALS)})
    )
