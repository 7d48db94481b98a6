"""Publish tables for downstream consumers: staged rows, flagged rows, the current state and exports."""

from pyspark.sql import DataFrame

from snaptrail.errors import ReconciliationFailed
from snaptrail.feed import Feed
from snaptrail.operators.checks import compare_counts
from snaptrail.operators.staging import find_flagged_rows, stage
from snaptrail.session import for_unsorted_write
from snaptrail.sources.frames import repartition_small_scan
from snaptrail.sources.publication import VersionedDataset
from snaptrail.sources.snapshot_folder import SnapshotFolder


def publish_staged(raw: DataFrame, feed: Feed, output: VersionedDataset) -> DataFrame:
    """Publish the ``staged`` table, failing if any snapshot's raw and staged row counts differ."""
    with output.new_edition() as version:
        rows = for_unsorted_write(stage(repartition_small_scan(raw, "row_no"), feed))
        staged = version.write("staged", rows, ["snapshot_id"])
        mismatch = (
            compare_counts(raw, staged, ["snapshot_id"])
            .where("expected_rows != actual_rows")
            .first()
        )
        if mismatch:
            raise ReconciliationFailed(
                f"Snapshot {mismatch.snapshot_id} has {mismatch.expected_rows} raw and {mismatch.actual_rows} staged rows"
            )
    return staged


def publish_flagged_rows(
    raw: DataFrame, feed: Feed, output: VersionedDataset
) -> DataFrame:
    """Publish ``flagged_rows``, a copy of the rows with data quality issues, for the upstream team."""
    with output.new_edition() as version:
        rows = for_unsorted_write(find_flagged_rows(raw, feed))
        return version.write("flagged_rows", rows, ["snapshot_id"])


def publish_current(
    current: DataFrame, partition_column: str, output: VersionedDataset
) -> DataFrame:
    """Publish ``current`` partitioned by ``partition_column`` to allow partition pruning."""
    with output.new_edition() as version:
        return version.write(
            "current",
            rebalance_partitions(current, partition_column),
            [partition_column],
        )


def rebalance_partitions(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by the output partition columns to avoid small files. Skewed partitions are split."""
    return rows.hint("rebalance", *columns)


def export_snapshot(
    current: DataFrame, folder: SnapshotFolder, snapshot_id: int
) -> str:
    """Export the current state as a snapshot in the source format and return its file name."""
    feed = folder.feed
    sort_columns = [feed.record_id, "version"]
    source_exprs = [
        f"CAST(`{field.name}` AS {field.source_type}) AS `{field.source}`"
        for field in feed.fields
    ]
    return folder.write(
        snapshot_id, current.selectExpr(*sort_columns, *source_exprs), sort_columns
    )
