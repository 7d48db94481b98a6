"""Compute point-in-time movement totals for each snapshot.

A version is added to the totals when it opens and subtracted when it closes, so running sums over
these events avoid joining every version with every snapshot. The events are aggregated first,
which leaves each window with at most one row per snapshot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, struct

from snaptrail.functions.measures import (
    TOTAL_TYPE,
    additive_flow_aggregates,
    alias_columns,
    finalize_flow_totals,
)
from snaptrail.operators import temporal, timeline
from snaptrail.outcomes import CORRECTED


def daily_totals(history: DataFrame) -> DataFrame:
    """Return totals per business date and snapshot, flagging those that the snapshot restated."""
    ids_sql = timeline.to_sql_array(timeline.history_snapshot_ids(history))
    aggregates = {"movements": count("*")} | additive_flow_aggregates()
    changes = (
        temporal.to_version_events(
            history.where("valid_to IS NULL OR valid_to > valid_from")
        )
        .groupBy(
            "movement_date",
            F.expr("snapshot_id AS changed_at"),
            F.expr("IF(opens, 1, -1) AS sign"),
        )
        .agg(*alias_columns(aggregates))
    )
    # The default window frame includes peer rows, so a snapshot's open and close events are summed together.
    date_window = Window.partitionBy("movement_date").orderBy("changed_at")
    totals = struct("movements", *alias_columns(finalize_flow_totals()))
    running_totals = (
        changes.withColumns(
            {
                name: F.expr(f"sum(sign * {name})").over(date_window)
                for name in aggregates
            }
        )
        .select("movement_date", "changed_at", totals.alias("totals"))
        .distinct()
        .withColumns(
            {
                "before": lag("totals").over(date_window),
                "until": lead("changed_at").over(date_window),
            }
        )
    )
    in_range = "id = changed_at OR (id > changed_at AND totals.movements > 0 AND (id >= until) IS NOT TRUE)"
    return running_totals.selectExpr(
        "*", f"explode(filter({ids_sql}, id -> {in_range})) AS snapshot_id"
    ).selectExpr(
        "snapshot_id",
        "movement_date",
        "totals.*",
        "(snapshot_id = changed_at AND before.movements > 0 AND before != totals) IS TRUE AS restated",
    )


def roll_forward(history: DataFrame) -> DataFrame:
    """Return the opening balance, changes and closing balance per direction and snapshot."""
    ids_sql = timeline.to_sql_array(timeline.history_snapshot_ids(history))
    change_types = {
        "added": f"opens AND NOT reason <=> '{CORRECTED}'",
        "corrected_in": f"opens AND reason = '{CORRECTED}'",
        "corrected_out": f"NOT opens AND reason = '{CORRECTED}'",
        "removed": f"NOT opens AND NOT reason <=> '{CORRECTED}'",
    }
    changes = (
        temporal.to_version_events(history)
        .groupBy("direction", F.expr("snapshot_id AS moved_at"))
        .agg(
            *[
                F.expr(f"sum(IF({condition}, amount, NULL)) AS {name}")
                for name, condition in change_types.items()
            ]
        )
    )
    # Fill gaps: each change row also covers the unchanged snapshots after it, and the first covers earlier ones.
    window = Window.partitionBy("direction").orderBy("moved_at")
    ranges = changes.withColumns(
        {
            "previous": lag("moved_at").over(window),
            "until": lead("moved_at").over(window),
        }
    )
    in_range = "(id >= moved_at OR previous IS NULL) AND (id >= until) IS NOT TRUE"
    per_snapshot = ranges.selectExpr(
        "*", f"explode(filter({ids_sql}, id -> {in_range})) AS snapshot_id"
    ).withColumns(
        {
            name: F.expr(f"coalesce(IF(snapshot_id = moved_at, {name}, NULL), 0)")
            for name in change_types
        }
    )
    net_change = "added + corrected_in - corrected_out - removed"
    closing_balance = F.expr(f"sum({net_change})").over(
        Window.partitionBy("direction").orderBy("snapshot_id")
    )
    measures = {"opening": f"closing - ({net_change})"} | {
        name: name for name in [*change_types, "closing"]
    }
    return per_snapshot.withColumn("closing", closing_balance).selectExpr(
        "snapshot_id",
        "direction",
        *[f"CAST({expr} AS {TOTAL_TYPE}) AS {name}" for name, expr in measures.items()],
    )
