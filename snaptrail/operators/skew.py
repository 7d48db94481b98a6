"""Skew-safe window operations and joins with exact results.

Spark evaluates a window partition in one task, and adaptive query execution does not split it.
:func:`apply_per_group` therefore detects skewed groups first. Non-skewed groups use standard windows
after a single shuffle; skewed groups use equivalent operations distributed across the cluster.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from snaptrail.functions.evaluation import prevent_inlining
from snaptrail.functions.measures import alias_columns
from snaptrail.sources import scratch

GROUP_ROWS_SETTING = "spark.snaptrail.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.snaptrail.maxBroadcastRows"
TASK_ROWS_SETTING = "spark.snaptrail.rowsPerTask"
DEFAULT_GROUP_ROWS = 250_000
DEFAULT_TASK_ROWS = 500_000
DEFAULT_BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 16 << 20
BUCKET_BITS = 16
# Target sample size for a group at the skew threshold, enough to estimate its size to about 2%.
SAMPLED_ROWS = 2500

Order = Sequence[str | Column]


def group_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate the tasks needed to sort or group the given number of rows with bounded memory per task."""
    return math.ceil(rows / task_row_limit(spark))


def can_broadcast(table: scratch.Saved) -> bool:
    """Return whether a table is within both the row and byte limits for broadcasting."""
    return (
        table.rows <= broadcast_row_limit(table.frame.sparkSession)
        and table.size_in_bytes <= BROADCAST_BYTES
    )


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame | scratch.Saved,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join rows with a potentially skewed join key to a lookup table that has few rows per key.

    A small lookup table is broadcast. Otherwise the rows are salted, and each lookup row is
    replicated only for the salts that occur with its key.
    """
    saved = lookup if isinstance(lookup, scratch.Saved) else scratch.save(lookup)
    if can_broadcast(saved):
        return rows.join(broadcast(saved.frame), list(on), how)
    num_salts = 4 * shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(num_salts)))
    replicated = salted.select(*on, "_salt").distinct().join(saved.frame, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class Windows:
    """Window operations for groups that fit in one task. Null keys are grouped like any other value."""

    def position(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Order, name: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return rows.withColumn(
            name,
            row_number()
            .over(Window.partitionBy(*group_by).orderBy(*order_by))
            .cast("long"),
        )

    def running(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Order,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ) -> DataFrame:
        """Replace columns with their running sum or maximum. Columns in ``sums`` must not contain nulls."""
        window = (
            Window.partitionBy(*group_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {
                name: agg.over(window)
                for name, agg in _cumulative_aggregates(sums, maxima).items()
            }
        )

    def totals(
        self, rows: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*group_by)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def preceding(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Order,
        column: str,
        n: int,
    ) -> DataFrame:
        """Add ``position`` and a ``preceding`` array of the previous ``n`` values of a non-null column."""
        # Split each group into overlapping blocks, copying the last n rows of each block into the next.
        block_size = max(n, group_row_limit(rows.sparkSession))
        lookback_window = (
            Window.partitionBy(*group_by, "_block")
            .orderBy("position")
            .rowsBetween(-n, -1)
        )
        return (
            self.position(rows, group_by, order_by, "position")
            .selectExpr(
                "*",
                f"explode(sequence(position DIV {block_size}, (position + {n}) DIV {block_size})) AS _block",
            )
            .withColumn("preceding", collect_list(column).over(lookback_window))
            .where(f"_block = position DIV {block_size}")
            .drop("_block")
        )


class SplitWindows(Windows):
    """Distributed equivalents of the :class:`Windows` operations, for groups of any size."""

    def position(self, rows, group_by, order_by, name):
        return self.running(
            rows.withColumn(name, lit(1)), group_by, order_by, sums=[name]
        )

    def running(self, rows, group_by, order_by, sums=(), maxima=()):
        # Range partitioning splits a skewed group into consecutive slices. Compute running aggregates
        # within each slice, then combine them with the aggregate of all preceding slices.
        partitioned = rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        sliced = scratch.save(partitioned).frame.withColumn("_group", struct(*group_by))
        aggregates = _cumulative_aggregates(sums, maxima)
        slice_window = Window.partitionBy("_group").orderBy("_slice")
        prior_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = (
            sliced.groupBy("_group", "_slice")
            .agg(*alias_columns(aggregates))
            .select(
                "_group",
                "_slice",
                struct(
                    *[
                        agg.over(prior_window).alias(name)
                        for name, agg in aggregates.items()
                    ]
                ).alias("_before"),
                row_number().over(slice_window).alias("_nth"),
            )
            .where("_nth > 1")
        )
        by_slice = sliced.repartitionById(
            shuffle_partitions(rows.sparkSession), "_slice"
        )
        local_running = super().running(
            by_slice, [*group_by, "_slice"], order_by, sums, maxima
        )
        # Only a slice's first group can span earlier slices, so this broadcasts at most one row per partition.
        joined = local_running.join(
            broadcast(prefix_totals), ["_group", "_slice"], "left"
        )
        running_columns = {
            name: expr(f"{name} + coalesce(_before.{name}, 0)") for name in sums
        }
        running_columns |= {name: greatest(name, f"_before.{name}") for name in maxima}
        return joined.withColumns(running_columns).select(*rows.columns)

    def totals(self, rows, group_by, aggregates):
        keyed = scratch.save(rows).frame.withColumn("_group", struct(*group_by))
        return skew_safe_join(
            keyed, keyed.groupBy("_group").agg(*alias_columns(aggregates)), ["_group"]
        ).drop("_group")


def _cumulative_aggregates(
    sums: Sequence[str], maxima: Sequence[str]
) -> dict[str, Column]:
    return {name: F.sum(name) for name in sums} | {name: F.max(name) for name in maxima}


def apply_per_group(
    rows: DataFrame | scratch.Saved,
    key: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
    max_rows: float = math.inf,
) -> DataFrame:
    """Apply ``transform(rows, windows)`` with skew handling. Its windows must not span groups of ``key``.

    Skew detection needs an extra scan of the key columns, so pass a materialized table if
    ``rows`` is expensive to compute. Detection is skipped if that table's row count, or the
    caller's ``max_rows`` upper bound, is within the group row limit.
    """
    if isinstance(rows, scratch.Saved):
        rows, max_rows = rows.frame, rows.rows
    size, is_skewed = (
        (max_rows, None)
        if max_rows <= group_row_limit(rows.sparkSession)
        else _detect_skewed_groups(rows, key)
    )
    if is_skewed is None:
        return transform(_repartition_by_key(rows, key, size), Windows())
    flagged = rows.withColumn("_crowded", prevent_inlining(is_skewed))
    non_skewed_rows = _repartition_by_key(
        flagged.where("NOT _crowded").drop("_crowded"), key, size
    )
    skewed_rows = scratch.save(flagged.where("_crowded").drop("_crowded")).frame
    return transform(non_skewed_rows, Windows()).unionByName(
        transform(skewed_rows, SplitWindows())
    )


def aggregate_high_cardinality(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column],
    extra_keys: Sequence[str | Column] = (),
) -> DataFrame:
    """Aggregate by ``extra_keys`` and a high-cardinality ``key`` that is nearly unique within a file.

    Spark's partial aggregation would hold most of each file split in memory without reducing it.
    It is only used for skewed groups and small tables; other rows are shuffled before aggregating.
    """

    def aggregate(df: DataFrame, _: Windows | None = None) -> DataFrame:
        return df.groupBy(*extra_keys, *key).agg(*aggregates)

    return (
        apply_per_group(rows, key, aggregate)
        if estimate_task_count(rows.sparkSession, rows.count()) > 1
        else aggregate(rows)
    )


def has_skewed_groups(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether shuffling by ``key`` would produce a heavily skewed partition."""
    return _detect_skewed_groups(rows, key)[1] is not None


def _repartition_by_key(rows: DataFrame, key: Sequence[str], size: float) -> DataFrame:
    """Repartition by key. For large tables, the partition count scales with the row count ``size``."""
    spark = rows.sparkSession
    num_tasks = estimate_task_count(spark, size)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(shuffle_partitions(spark), num_cores):
        return rows.repartition(*key)
    return rows.repartition(math.ceil(num_tasks / num_cores) * num_cores, *key)


def _detect_skewed_groups(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the estimated row count and a predicate matching all rows of skewed groups (None if no skew).

    Groups are counted in a fixed number of hash buckets, which bounds both the shuffle and the result.
    A bucket is skewed if it exceeds both the group row limit and twice the median bucket size. Sampling
    is safe because the counts only determine how a group is processed and cannot change its result.
    """
    limit = group_row_limit(rows.sparkSession)
    weight = max(min(limit, task_row_limit(rows.sparkSession)) // SAMPLED_ROWS, 1)
    bucket = shiftrightunsigned(xxhash64(*key), 64 - BUCKET_BITS)
    candidates_agg = expr(
        f"collect_list(IF(2 * count > {limit}, struct(bucket, count), NULL))"
    )
    buckets = (
        rows.select(*key).sample(1 / weight, seed=0).groupBy(bucket.alias("bucket"))
    )
    total, candidates = (
        buckets.agg(expr(f"{weight} * count(*) AS count"))
        .agg(F.sum("count"), candidates_agg)
        .first()
    )
    bucket_sizes = dict(candidates)
    median_index = 1 << (BUCKET_BITS - 1)
    median = (
        sorted(bucket_sizes.values(), reverse=True)[median_index]
        if len(bucket_sizes) > median_index
        else 0
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(limit, 2 * median)
    ]
    return total or 0, bucket.isin(skewed_buckets) if skewed_buckets else None


def with_totals(
    rows: DataFrame | scratch.Saved, group_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row."""
    return apply_per_group(
        rows, group_by, lambda df, windows: windows.totals(df, group_by, aggregates)
    )


def with_position(
    rows: DataFrame | scratch.Saved,
    group_by: Sequence[str],
    order_by: Order,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return apply_per_group(
        rows,
        group_by,
        lambda df, windows: windows.position(df, group_by, order_by, name),
    )


def with_overall_position(
    rows: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number, using a distributed sort instead of a window."""
    # The generated id stores the partition id in its upper bits and the row index in the lower 33 bits.
    saved = scratch.save(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id()),
        last=F.max(name),
    )
    if saved.rows == 0 or saved.measured["last"] == saved.rows - 1:
        return saved.frame.withColumn(name, expr(f"{name} + 1"))

    partition_id_sql = f"CAST(shiftright({name}, 33) AS int)"
    partition_sizes = dict(
        saved.frame.groupBy(expr(partition_id_sql)).count().collect()
    )
    offsets, start_position = [], 1
    for partition_id in range(max(partition_sizes) + 1):
        offsets.append(f"{start_position - (partition_id << 33)}L")
        start_position += partition_sizes.get(partition_id, 0)
    return saved.frame.withColumn(
        name, expr(f"{name} + array({', '.join(offsets)})[{partition_id_sql}]")
    )
