"""Identify snapshot files among the delivered files and determine which can be loaded.

Each ``folder`` is an independent feed, and all folders are processed together.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    rlike,
    sha2,
    when,
)

from snaptrail.feed import Feed
from snaptrail.operators.skew import (
    Windows,
    apply_per_group,
    with_position,
    with_totals,
)
from snaptrail.sources import scratch

LOAD = "LOAD"
SKIP = "SKIP"
REJECT_CHANGED = "REJECT_CHANGED"
REJECT_LATE = "REJECT_LATE"
FAIL = "FAIL"
NOT_REACHED = "NOT_REACHED"

# Status that a run reports after executing each action.
STATUS_BY_ACTION = {
    LOAD: "LOADED",
    SKIP: "SKIPPED",
    REJECT_CHANGED: "REJECTED_CHANGED",
    REJECT_LATE: "REJECTED_LATE",
    FAIL: "FAILED",
    NOT_REACHED: NOT_REACHED,
}


def filter_parquet_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each folder's top-level Parquet files, with ``snapshot_id`` parsed from the file name.

    The id is null if the name does not match the feed's pattern, and 0 if it matches without digits.
    """
    pattern = rf"\A{re.escape(feed.file_prefix)}([0-9]*)\.parquet\z"
    snapshot_id = concat(lit("0"), regexp_extract("file_name", pattern, 1)).try_cast(
        "bigint"
    )
    return files.where(
        "endswith(file_name, '.parquet') AND NOT contains(file_name, '/')"
    ).withColumn("snapshot_id", when(rlike("file_name", lit(pattern)), snapshot_id))


def filter_snapshot_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the files that match the snapshot naming pattern, with their ``snapshot_id``."""
    return filter_parquet_files(files, feed).where("snapshot_id IS NOT NULL")


def discover(files: DataFrame, feed: Feed) -> DataFrame:
    """Mark each Parquet file as SNAPSHOT or IGNORED, and assign each snapshot a ``load_order``."""
    order_by = [asc_nulls_last("snapshot_id"), "file_name"]
    return with_position(
        filter_parquet_files(files, feed), ["folder"], order_by
    ).selectExpr(
        *files.columns,
        "IF(snapshot_id IS NULL, 'IGNORED', 'SNAPSHOT') AS status",
        "snapshot_id",
        "IF(snapshot_id IS NULL, NULL, position) AS load_order",
    )


def with_file_hash(files: DataFrame) -> DataFrame:
    """Add the SHA-256 of each file's ``content``."""
    return files.withColumn("file_hash", sha2("content", 256))


def count_file_copies(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its size, its hash and the number of identical ``copies`` in the folder."""
    hashed = with_file_hash(
        files.selectExpr("*", "bigint(octet_length(content)) AS size_bytes")
    ).drop("content")
    return with_totals(scratch.save(hashed), ["folder", "file_hash"], copies=count("*"))


def assign_load_actions(
    files: DataFrame, ledger: DataFrame, valid_condition: str = "true"
) -> DataFrame:
    """Add the ``action`` for each snapshot file, evaluated in load order.

    A snapshot already in the ledger is skipped, or rejected if its ``file_hash`` differs. A new one
    is rejected if a higher id is already loaded, and fails unless the SQL ``valid_condition`` holds.
    Files after a folder's first rejection or failure are marked NOT_REACHED.

    No loop is needed: files are in ascending order, so loading one affects only the other
    files with the same snapshot id.
    """
    action = f"""
        CASE WHEN known_hash IS NOT NULL THEN IF(file_hash = known_hash, '{SKIP}', '{REJECT_CHANGED}')
             WHEN snapshot_id < highest_known THEN '{REJECT_LATE}'
             WHEN file_name = first_file.file_name THEN IF({valid_condition}, '{LOAD}', '{FAIL}')
             ELSE IF(file_hash = first_file.file_hash, '{SKIP}', '{REJECT_CHANGED}')
        END"""
    sort_key = "struct(snapshot_id, file_name)"

    def assign_actions(rows: DataFrame, windows: Windows) -> DataFrame:
        snapshot_aggregates = {
            "known_hash": F.max("ledger_hash"),
            "first_file": expr(
                "min(IF(ledger_hash IS NULL, struct(file_name, file_hash), NULL))"
            ),
        }
        rows = windows.totals(rows, ["folder", "snapshot_id"], snapshot_aggregates)
        max_loaded_id = expr("max(IF(ledger_hash IS NULL, NULL, snapshot_id))")
        rows = windows.totals(rows, ["folder"], {"highest_known": max_loaded_id})
        rows = rows.where("ledger_hash IS NULL").withColumn("action", expr(action))
        first_error_key = expr(
            f"min(IF(action IN ('{LOAD}', '{SKIP}'), NULL, {sort_key}))"
        )
        rows = windows.totals(rows, ["folder"], {"stop": first_error_key})
        return rows.selectExpr(
            *files.columns, f"IF({sort_key} > stop, '{NOT_REACHED}', action) AS action"
        )

    # A snapshot that was not loaded from a file has no hash, so no file can match it.
    loaded = ledger.selectExpr(
        "folder", "snapshot_id", "coalesce(file_hash, '') AS ledger_hash"
    )
    return apply_per_group(
        files.unionByName(loaded, allowMissingColumns=True), ["folder"], assign_actions
    )


def assign_load_actions_by_arrival(files: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add the ``action`` for each snapshot file, evaluated in order of ``arrived_at`` and ``file_id``.

    ``accepted`` holds the previously accepted files. A rejection does not block later files.
    The highest accepted id is always the highest seen, so a file is accepted if and only if it
    is the first to raise its folder's running maximum.
    """
    arrival_key = "struct(arrived_at, file_id, file_hash)"
    action = f"""
        CASE WHEN taken IS NULL THEN '{REJECT_LATE}'
             WHEN file_id = taken.file_id THEN '{LOAD}'
             ELSE IF(file_hash = taken.file_hash, '{SKIP}', '{REJECT_CHANGED}')
        END"""

    def assign_actions(rows: DataFrame, windows: Windows) -> DataFrame:
        rows = rows.withColumn("highest", col("snapshot_id"))
        rows = windows.running(
            rows,
            ["folder"],
            ["arrived_at", "file_id", "snapshot_id"],
            maxima=["highest"],
        )
        accepted_file = expr(f"min(IF(snapshot_id = highest, {arrival_key}, NULL))")
        rows = windows.totals(rows, ["folder", "snapshot_id"], {"taken": accepted_file})
        return rows.where("file_id IS NOT NULL").selectExpr(
            *files.columns, f"{action} AS action"
        )

    # Previously accepted files get a null arrival time, so they sort before all new files.
    previous_files = accepted.select("folder", "snapshot_id", "file_hash")
    return apply_per_group(
        files.unionByName(previous_files, allowMissingColumns=True),
        ["folder"],
        assign_actions,
    )
