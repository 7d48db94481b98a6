"""Change detection queries over consecutive raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.movements import MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.operators import (
    change_analysis,
    diff,
    pairing,
    snapshot_monitoring,
    timeline,
)
from snaptrail.plans.announced_dates import diff_announced, stage_by_date
from snaptrail.queries.common import new_output, read_raw
from snaptrail.sources.frames import read_table

CANDIDATE_KEYS = {
    "standard": MOVEMENTS.key,
    "without_entity": [name for name in MOVEMENTS.key if name != "entity"],
    "without_date": [name for name in MOVEMENTS.key if name != "movement_date"],
    "client_amount": ["client_id", "amount"],
}


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row as unchanged, corrected, new, deleted or ambiguous relative to the previous snapshot."""
    return diff.diff_snapshots(read_raw(spark, data_dir), MOVEMENTS)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the six outcome counts for each snapshot."""
    return diff.summarize_changes(read_raw(spark, data_dir), MOVEMENTS)


def changes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and outcomes per business date to show how far back each snapshot's changes go."""
    return snapshot_monitoring.changes_by_date(read_raw(spark, data_dir))


def inferred_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inferred correction with its old and new amount and description."""
    change_type_expr = """
        CASE WHEN old.description <=> new.description THEN 'AMOUNT'
             WHEN old.amount <=> new.amount THEN 'DESCRIPTION'
             ELSE 'BOTH'
        END"""
    return change_analysis.infer_corrections(
        read_raw(spark, data_dir), MOVEMENTS
    ).selectExpr(
        "snapshot_id",
        "new.row_no AS new_row_no",
        "old.row_no AS old_row_no",
        "client_id",
        "movement_date",
        "old.amount AS old_amount",
        "new.amount AS new_amount",
        "new.amount - old.amount AS amount_change",
        "old.description AS old_description",
        "new.description AS new_description",
        f"{change_type_expr} AS changed",
    )


def ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose changes could not be paired, with their old and new row counts and total amounts."""
    return change_analysis.find_ambiguous_keys(read_raw(spark, data_dir))


def resolve_ambiguous_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose pairs for ambiguous rows, matching the closest amounts first. The history is not modified."""
    return pairing.pair_ambiguous_rows(read_raw(spark, data_dir))


def compare_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes for each of ``CANDIDATE_KEYS`` to show the trade-off between corrections and ambiguity."""
    return change_analysis.compare_keys(
        read_raw(spark, data_dir), MOVEMENTS, CANDIDATE_KEYS
    )


def inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of each inferred outcome using the feed with ground-truth ids."""
    return change_analysis.evaluate_inference_accuracy(
        read_table(spark, data_dir, "tagged_movements"), TAGGED_MOVEMENTS
    )


def number_identical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that share a candidate key in their snapshot, numbered among their copies."""
    return change_analysis.number_duplicates(read_raw(spark, data_dir), MOVEMENTS)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new movements dated on or before the previous snapshot's latest business date."""
    return snapshot_monitoring.count_late_arrivals(read_raw(spark, data_dir))


def partial_snapshot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, funds and institutions whose row count dropped by more than half in one snapshot."""
    return snapshot_monitoring.detect_segment_drops(
        read_raw(spark, data_dir), ["product", "fund", "entity"]
    )


def verify_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dates that actually changed with those in the source's change notices."""
    return snapshot_monitoring.verify_notices(
        read_raw(spark, data_dir), read_table(spark, data_dir, "change_notices")
    )


def diff_announced_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff rows with announced or null dates without scanning the other date partitions."""
    raw = read_raw(spark, data_dir)
    notices = read_table(spark, data_dir, "change_notices")
    return diff_announced(
        stage_by_date(raw, new_output(spark)),
        notices,
        timeline.collect_snapshot_ids(raw),
    )
