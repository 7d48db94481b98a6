"""Data quality checks on stored tables. Violations are returned as rows, never raised as errors."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import checks, history_checks
from snaptrail.operators.staging import clean
from snaptrail.queries.common import read_current, read_history, read_raw
from snaptrail.sources.frames import read_table

PRIMARY_KEYS = {
    "history_replica": ("record_id", "version"),
    "tagged_movements": ("snapshot_id", "txn_id"),
}


def _read_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_replica")


def reconcile_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored current state with each raw snapshot, by row count and by value."""
    snapshots = clean(read_raw(spark, data_dir), MOVEMENTS)
    return checks.reconcile_with_current(
        snapshots, read_current(spark, data_dir), MOVEMENTS.values
    )


def reconcile_history_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that are missing, extra, duplicated or modified in the replica."""
    return history_checks.compare_with_replica(
        read_history(spark, data_dir), _read_replica(spark, data_dir)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the ``PRIMARY_KEYS`` tables, which do not enforce uniqueness."""
    violations = [
        checks.find_duplicate_keys(
            read_table(spark, data_dir, table), (key_1, key_2)
        ).selectExpr(
            f"'{table}' AS table_name",
            f"bigint({key_1}) AS key_1",
            f"bigint({key_2}) AS key_2",
            "row_count",
        )
        for table, (key_1, key_2) in PRIMARY_KEYS.items()
    ]
    return DataFrame.union(*violations)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replica's nulls in each column required by the history schema."""
    return checks.null_rows(_read_replica(spark, data_dir), MOVEMENTS.required_columns)


def check_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replica records whose versions are misnumbered, overlap, have gaps or are incorrectly open."""
    return history_checks.find_broken_chains(_read_replica(spark, data_dir))


def check_outcome_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the replica's outcome counts sum to the row counts of each snapshot and its predecessor."""
    return history_checks.compute_outcome_balance(_read_replica(spark, data_dir))
