"""Approximate monitoring metrics. Only fixed-size sketches are shuffled, never the input rows."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_sketch_agg,
)

from snaptrail.functions.hashing import short_fingerprint
from snaptrail.operators import timeline
from snaptrail.sources import scratch

# Log2 of the sketch sizes. Standard errors are about 0.8% (HLL) and 1.1% (Theta).
HLL_BITS = 14
THETA_BITS = 13


def distinct_counts(df: DataFrame, subjects: Mapping[str, Column]) -> DataFrame:
    """Estimate each subject's distinct non-null count per snapshot (``in_snapshot``) and cumulatively (``so_far``)."""
    sketches = [hll_sketch_agg(name, HLL_BITS).alias(name) for name in subjects]
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("subject").orderBy("snapshot_id")
    )
    return (
        df.withColumns(dict(subjects))
        .groupBy("snapshot_id")
        .agg(expr("count(*) AS row_count"), *sketches)
        .unpivot(["snapshot_id", "row_count"], list(subjects), "subject", "sketch")
        .select(
            "snapshot_id",
            "subject",
            "row_count",
            hll_sketch_estimate("sketch").alias("in_snapshot"),
            hll_sketch_estimate(cumulative_sketch).alias("so_far"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count (``values``) and the named approximate quantiles for each group."""
    estimates = percentile_approx(
        column, list(quantiles.values()), ceil(1 / rank_error)
    )
    return (
        df.groupBy(*by)
        .agg(count(column).alias("values"), estimates.alias("estimates"))
        .where("`values` > 0")
        .selectExpr(
            *by,
            "`values`",
            *[f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Find the non-null values that occur in at least a ``support`` fraction of a snapshot's rows.

    False positives are possible, but none has a frequency below half of ``support``.
    """
    # At this size, the frequent-items sketch's error is well under a quarter of the support threshold.
    k = ceil(2 / support)
    max_tracked = ceil(32 / support)
    return (
        df.groupBy("snapshot_id")
        .agg(
            expr("count(*) AS snapshot_rows"),
            expr(f"approx_top_k({column}, {k}, {max_tracked}) AS commonest"),
        )
        .selectExpr("snapshot_id", "snapshot_rows", "inline(commonest)")
        .where(f"item IS NOT NULL AND count >= {0.75 * support} * snapshot_rows")
        .selectExpr(
            "snapshot_id",
            f"item AS {column}",
            "snapshot_rows",
            "count AS estimated_rows",
        )
    )


def snapshot_overlap(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of snapshots, comparing rows on ``columns``."""
    by_snapshot = df.withColumn("content", short_fingerprint(columns)).groupBy(
        "snapshot_id"
    )
    sketches = scratch.save(
        by_snapshot.agg(theta_sketch_agg("content", THETA_BITS).alias("sketch"))
    ).frame
    later_ids = f"filter({timeline.to_sql_array(timeline.collect_snapshot_ids(sketches))}, id -> id > snapshot_id)"
    pairs = sketches.selectExpr(
        "snapshot_id AS earlier_snapshot_id",
        "sketch AS earlier",
        f"explode({later_ids}) AS later_snapshot_id",
    ).join(sketches.toDF("later_snapshot_id", "later"), "later_snapshot_id")
    # Both estimates use the union's sample, so identical snapshots score exactly 1.
    union_sql = f"theta_union(earlier, later, {THETA_BITS})"
    intersection_sql = (
        f"theta_intersection(theta_intersection(earlier, later), {union_sql})"
    )
    jaccard_sql = f"theta_sketch_estimate({intersection_sql}) / theta_sketch_estimate({union_sql})"
    return pairs.selectExpr(
        "earlier_snapshot_id", "later_snapshot_id", f"{jaccard_sql} AS overlap"
    )
