"""Audit a history table for corruption, including duplicate, missing, altered or null rows.

Each check aggregates first, so even heavily duplicated rows do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from snaptrail.functions.measures import counts
from snaptrail.operators import temporal
from snaptrail.operators.checks import compare_counts, count_mismatch_aggregates
from snaptrail.outcomes import INSERTIONS, CORRECTED, DELETIONS


def compare_with_replica(
    history: DataFrame, replica: DataFrame, record_id: str = "record_id"
) -> DataFrame:
    """Return the versions that differ between the history and a replica, with the type of ``problem``."""
    problem = """
        CASE WHEN sum(expected_rows) = 0 THEN 'STRAY'
             WHEN sum(actual_rows) = 0 THEN 'LOST'
             WHEN min(expected_rows) = 0 THEN 'ALTERED'
             ELSE 'REPEATED'
        END"""
    return (
        compare_counts(history, replica, history.columns)
        .groupBy(record_id, "version")
        .agg(*count_mismatch_aggregates(), expr(f"{problem} AS problem"))
        .where("missing > 0 OR surplus > 0")
    )


def find_broken_chains(history: DataFrame, record_id: str = "record_id") -> DataFrame:
    """Return one row per record and ``problem`` in its version numbering, validity ranges or current flags."""
    # Avoid a self-join by emitting each row twice: at its own version and as the previous version's successor.
    stacked = history.dropna(subset=[record_id, "version", "valid_from"]).selectExpr(
        "*",
        "stack(2, true, bigint(version), false, bigint(version) - 1) AS (own, number)",
    )
    # A version's valid_to and its successors' valid_from must all be equal.
    boundary = "IF(own, valid_to, valid_from)"
    per_version = stacked.groupBy(record_id, "number").agg(
        *counts(
            copies="own",
            successors="NOT own",
            current="own AND is_current",
            empty_ranges="own AND valid_to <= valid_from",
            wrong_flags="own AND is_current = (valid_to IS NOT NULL)",
            corrected=f"own AND close_reason = '{CORRECTED}'",
        ),
        expr(
            f"count({boundary}) < count(*) OR min({boundary}) < max({boundary}) AS mismatch"
        ),
    )
    problem_conditions = {
        "MANY_CURRENT": "sum(current) > 1",
        "BAD_NUMBERING": "max(copies) > 1 OR min(number) != 1 OR max(number) != count(*)",
        "EMPTY_RANGE": "sum(empty_ranges) > 0",
        "WRONG_FLAG": "sum(wrong_flags) > 0",
        "BROKEN_LINK": "any(successors > 0 AND mismatch)",
        "NO_SUCCESSOR": "any(successors = 0 AND corrected > 0)",
    }
    problems_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in problem_conditions.items()
    )
    return (
        per_version.where("copies > 0")
        .groupBy(record_id)
        .agg(expr(f"array({problems_sql}) AS problems"))
        .selectExpr(record_id, "explode(problems) AS problem")
        .where("problem IS NOT NULL")
    )


def compute_outcome_balance(history: DataFrame) -> DataFrame:
    """Check that each snapshot's recorded outcomes reconcile with its row count and the previous snapshot's."""
    has_valid_range = "(valid_to IS NULL OR valid_to > valid_from)"
    event_counts = counts(
        entered=f"opens AND {has_valid_range}",
        exited=f"NOT opens AND {has_valid_range}",
        corrected=f"opens AND reason = '{CORRECTED}'",
        added=f"opens AND reason IN {INSERTIONS}",
        removed=f"NOT opens AND reason IN {DELETIONS}",
    )
    per_snapshot = (
        temporal.to_version_events(history.where("valid_from IS NOT NULL"))
        .groupBy("snapshot_id")
        .agg(*event_counts)
    )
    # The unpartitioned window is safe because its input has only one row per snapshot.
    row_counts = per_snapshot.withColumn(
        "row_count", expr("sum(entered - exited)").over(Window.orderBy("snapshot_id"))
    )
    return row_counts.selectExpr(
        "snapshot_id",
        "row_count",
        "row_count - entered + exited AS previous_rows",
        "row_count - entered AS unchanged",
        "corrected",
        "added",
        "removed",
        "entered - corrected - added AS incoming_gap",
        "exited - corrected - removed AS outgoing_gap",
    ).selectExpr("*", "incoming_gap = 0 AND outgoing_gap = 0 AS balanced")
