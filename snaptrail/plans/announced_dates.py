"""Compare only the business dates that the source announces as changed.

The date is part of the candidate key, so a date's outcomes do not depend on any other date. Staged
rows are partitioned by snapshot and date, so partition pruning skips all other dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, timeline
from snaptrail.operators.skew import skew_safe_join
from snaptrail.operators.staging import with_flags_and_fingerprints, clean
from snaptrail.outcomes import UNCHANGED
from snaptrail.plans.publish import rebalance_partitions
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import VersionedDataset

NOTICE_TYPES = {"snapshot_id": "bigint", "movement_date": "date"}


def stage_by_date(raw: DataFrame, output: VersionedDataset) -> DataFrame:
    """Publish the ``staged`` table, partitioned by snapshot and business date."""
    partition_columns = list(NOTICE_TYPES)
    # Fingerprints do not compress, so they are computed after the shuffle.
    rebalanced = rebalance_partitions(clean(raw, MOVEMENTS), *partition_columns)
    with output.new_edition() as dataset_version:
        return dataset_version.write(
            "staged",
            with_flags_and_fingerprints(rebalanced, MOVEMENTS),
            partition_columns,
        )


def diff_announced(
    staged: DataFrame, notices: DataFrame, snapshot_ids: Sequence[int]
) -> DataFrame:
    """Return the changes between the given snapshots, for announced dates and rows with a null date."""
    null_dates = create_literal_df(
        staged.sparkSession,
        NOTICE_TYPES,
        [{"snapshot_id": snapshot_id} for snapshot_id in snapshot_ids],
    )
    dates_to_compare = null_dates.union(notices.select(*NOTICE_TYPES)).where(
        col("snapshot_id").isin(snapshot_ids[1:])
    )
    announced = scratch.save(
        dates_to_compare.distinct().withColumn(
            "slice", _date_partition_key("snapshot_id")
        )
    )
    current_and_previous = explode(
        array(
            "slice", _date_partition_key(timeline.previous_snapshot_sql(snapshot_ids))
        )
    )
    # Safe to collect: the number of partition keys grows with the calendar, not with the row count.
    partition_keys = (
        announced.frame.select(current_and_previous.alias("slice"))
        .distinct()
        .toArrow()["slice"]
        .to_pylist()
    )
    keys_sql = ", ".join(["NULL", *(f"'{key}'" for key in partition_keys)])
    rows = staged.withColumn("slice", _date_partition_key("snapshot_id")).where(
        f"slice IN ({keys_sql})"
    )

    # A partition read for one comparison also appears in the adjacent one, without its counterpart.
    changes = (
        diff.pair_rows(
            diff.save_comparable(rows, keep=["movement_date"], ids=snapshot_ids),
            by=["movement_date"],
        )
        .where(f"outcome != '{UNCHANGED}'")
        .withColumn("slice", _date_partition_key("snapshot_id"))
    )
    return skew_safe_join(
        changes, announced.narrowed(announced.frame.select("slice")), ["slice"], "inner"
    ).selectExpr(
        "snapshot_id",
        "old_row AS old_row_no",
        "new_row AS new_row_no",
        "outcome",
        "movement_date",
    )


def _date_partition_key(snapshot_sql: str) -> Column:
    """Build a non-null key for a snapshot's date partition, including the null-date partition."""
    return expr(f"concat_ws('/', {snapshot_sql}, movement_date)")
