"""Build audit statements: a client's movement totals for a date range, as of a snapshot.

Joining requests to versions by client would pair every request for a large account with every one
of its movements. Instead, each client's state at each requested snapshot is aggregated to daily
totals. A request's totals are then the difference between the running sums at its two boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, count, expr

from snaptrail.functions.measures import (
    additive_flow_aggregates,
    alias_columns,
    finalize_flow_totals,
    sum_expressions,
)
from snaptrail.operators import timeline
from snaptrail.operators.skew import can_broadcast, skew_safe_join, apply_per_group
from snaptrail.sources import scratch

# `moment` is a 1-based index into the history's snapshots (0 is before the first). NOW means the current state.
NOW = -1

# Sentinels in days since the Unix epoch. UNDATED sorts before all real dates, so only a fully unbounded range includes it.
UNDATED = -(1 << 40)
MAX_DAY = 1 << 40

STATE_KEY = ["client_id", "moment"]


def build_statements(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per request with its movement count, the number since revised, and flow totals.

    A null snapshot selects the current state, and a null date leaves that end of the range unbounded.
    """
    ids = timeline.history_snapshot_ids(history)
    ranges = _build_request_ranges(requests, ids)
    measures = {
        "movements": count("*"),
        "since_revised": expr("count_if(NOT is_current)"),
    } | additive_flow_aggregates()
    daily_totals = _daily_totals(history, ranges, ids, measures)

    zeros = [f"0 AS {name}" for name in measures]
    boundaries = ranges.selectExpr(
        *STATE_KEY,
        "request_id",
        *zeros,
        "stack(2, after_day, -1, last_day, 1) AS (day, sign)",
    )
    # Daily totals have a null request id, so they sort before the boundary rows for the same day.
    running_totals = apply_per_group(
        scratch.save(daily_totals.unionByName(boundaries, allowMissingColumns=True)),
        STATE_KEY,
        lambda df, windows: windows.running(
            df, STATE_KEY, ["day", "request_id"], sums=list(measures)
        ),
    )
    return (
        running_totals.where("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(*sum_expressions(**{name: f"sign * {name}" for name in measures}))
        .select(
            "request_id",
            "movements",
            "since_revised",
            *alias_columns(finalize_flow_totals()),
        )
    )


def _build_request_ranges(requests: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Convert each request to a ``moment`` and the range ``(after_day, last_day]``. A reversed range is empty."""
    after_day = f"coalesce(unix_date(date_from) - 1L, IF(date_to IS NULL, {UNDATED - 1}, {UNDATED}))"
    return requests.selectExpr(
        "request_id",
        "client_id",
        f"IF(snapshot_id IS NULL, {NOW}, size(filter({timeline.to_sql_array(ids)}, id -> id <= snapshot_id))) AS moment",
        f"{after_day} AS after_day",
        f"greatest(coalesce(unix_date(date_to), {MAX_DAY}), {after_day}) AS last_day",
    )


def _daily_totals(
    history: DataFrame,
    ranges: DataFrame,
    ids: Sequence[int],
    measures: dict[str, Column],
) -> DataFrame:
    """Aggregate the measures by day for each requested client and ``moment``."""
    requested = scratch.save(
        ranges.groupBy("client_id").agg(collect_set("moment").alias("moments"))
    )
    if can_broadcast(requested):
        # Requests usually cover few clients, so filter out the other clients' versions before the shuffle.
        history = history.join(broadcast(requested.frame), "client_id", "left_semi")
    intervals = history.groupBy(
        "client_id", "movement_date", "valid_from", "valid_to", "is_current"
    ).agg(*alias_columns(measures))
    ids_sql = timeline.to_sql_array(ids)
    return (
        skew_safe_join(intervals, requested, ["client_id"], "inner")
        .withColumn("opened", expr(f"array_position({ids_sql}, valid_from)"))
        .withColumn("closed", expr(f"array_position({ids_sql}, valid_to)"))
        .selectExpr("*", "explode(moments) AS moment")
        .where(
            f"IF(moment = {NOW}, is_current, moment >= opened AND (closed IS NULL OR moment < closed))"
        )
        .groupBy(
            *STATE_KEY, expr(f"coalesce(unix_date(movement_date), {UNDATED}) AS day")
        )
        .agg(*sum_expressions(**{name: name for name in measures}))
    )
