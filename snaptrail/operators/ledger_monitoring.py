"""Monitor a multi-feed ledger (one ``folder`` per feed) for gaps, volume anomalies and modified files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, sort_array

from snaptrail.operators.admission import with_file_hash
from snaptrail.operators.skew import can_broadcast, apply_per_group
from snaptrail.sources import scratch
from snaptrail.sources.parquet_bytes import validate_files


def compute_load_sequence(ledger: DataFrame) -> DataFrame:
    """Return each load's ``position`` in its feed and the number of snapshot ids skipped before it."""
    skipped = "snapshot_id - get(preceding, 0) - 1"
    return _with_preceding(ledger, "snapshot_id", 1).selectExpr(
        "folder",
        "snapshot_id",
        "file_name",
        "row_count",
        "position",
        f"{skipped} AS ids_skipped",
    )


def detect_volume_anomalies(
    ledger: DataFrame, window: int = 7, min_loads: int = 3, tolerance: float = 0.25
) -> DataFrame:
    """Compare each load's row count with the median of the previous ``window`` loads.

    With fewer than ``min_loads`` earlier loads there is no baseline.
    """
    median = "(double(sizes[(size(sizes) - 1) DIV 2]) + double(sizes[size(sizes) DIV 2])) / 2"
    alert = f"""
        CASE WHEN baseline IS NULL THEN 'NO_BASELINE'
             WHEN row_count < {1 - tolerance} * baseline THEN 'DROP'
             WHEN row_count > {1 + tolerance} * baseline THEN 'SURGE'
             ELSE 'NONE'
        END"""
    return (
        _with_preceding(ledger, "row_count", window)
        .withColumn("sizes", sort_array("preceding"))
        .selectExpr(
            "folder",
            "snapshot_id",
            "row_count",
            f"IF(size(sizes) >= {min_loads}, {median}, NULL) AS baseline",
        )
        .selectExpr("*", f"{alert} AS alert")
    )


def audit_files(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Report whether each load's file is INTACT, ALTERED or MISSING, and whether its row count still matches."""
    # Reduce each file to a hash and a row count before the join to avoid shuffling file contents. For
    # the same reason, only prefilter files with no ledger entry if a broadcast join can do it.
    file_names = scratch.save(ledger.select("folder", "file_name"))
    if can_broadcast(file_names):
        files = files.join(
            broadcast(file_names.frame), ["folder", "file_name"], "left_semi"
        )
    file_stats = validate_files(
        with_file_hash(files), ["folder", "file_name", "file_hash"], {}
    ).selectExpr(
        "folder", "file_name", "file_hash AS hash_now", "row_count AS file_rows"
    )
    return ledger.join(file_stats, ["folder", "file_name"], "left").selectExpr(
        "folder",
        "snapshot_id",
        "CASE hash_now = file_hash WHEN true THEN 'INTACT' WHEN false THEN 'ALTERED' ELSE 'MISSING' END AS status",
        "row_count AS ledger_rows",
        "file_rows",
        "row_count = file_rows AS rows_match",
    )


def _with_preceding(ledger: DataFrame, column: str, count: int) -> DataFrame:
    return apply_per_group(
        ledger,
        ["folder"],
        lambda loads, windows: windows.preceding(
            loads, ["folder"], ["snapshot_id"], column, count
        ),
    )
