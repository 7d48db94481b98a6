"""Compute audit metrics and validate a load's output before it is committed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, when

from snaptrail.feed import Feed
from snaptrail.functions.measures import counts
from snaptrail.operators import checks, temporal
from snaptrail.operators.history_parts import ENDED, filter_open_versions
from snaptrail.operators.versions import STORED
from snaptrail.outcomes import INSERTIONS, CORRECTED, DELETIONS

# Audit columns that must all be 0 for a snapshot to be committed.
FAILURE_METRICS = (
    "lost_in_staging",
    "repeated_rows",
    "repeated_versions",
    "incomplete_versions",
    "missing",
    "surplus",
)

# Consecutive row numbers per bucket. Each is counted in its own column, so a bucket shuffles as one row.
ROW_NUMBERS_PER_GROUP = 16


def with_carried_over_versions(
    written: DataFrame,
    previously_open: DataFrame,
    feed: Feed,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Union the versions a load wrote with those it left open, as readers will see them.

    Versions from earlier loads are treated as opened at ``STORED``, before all of this load's snapshots.
    """
    is_ended = col("part") == ENDED
    carried_over = filter_open_versions(
        previously_open.select(*scope, *feed.history_types),
        written.where(is_ended),
        feed,
        scope,
    )
    carried_over = carried_over.withColumns(
        {"valid_from": lit(STORED), "valid_to": lit(None)}
    )
    changed = written.withColumn(
        "valid_from", when(is_ended, STORED).otherwise(col("valid_from"))
    )
    return changed.select(*carried_over.columns).union(carried_over)


def reconcile_steps(
    rows: DataFrame, versions: DataFrame, feed: Feed, scope: Sequence[str]
) -> DataFrame:
    """Incrementally reconcile the snapshots of multiple feeds against their versions.

    A snapshot plus the versions it closed must equal the previous snapshot plus the versions it
    opened. Versions older than their feed's ``first_snapshot_id`` count as opened by that snapshot.
    """
    columns = [*scope, *feed.values]
    closed = versions.where("NOT is_current").selectExpr(
        "valid_to AS snapshot_id", *columns
    )
    opened = versions.selectExpr(
        "greatest(valid_from, first_snapshot_id) AS snapshot_id", *columns
    )
    previous = rows.where("next_snapshot_id IS NOT NULL").selectExpr(
        "next_snapshot_id AS snapshot_id", *columns
    )
    received = rows.select("snapshot_id", *columns)
    return checks.reconcile(
        received.union(closed),
        previous.union(opened),
        [*scope, "snapshot_id"],
        feed.values,
    )


def count_received(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return raw.groupBy(*scope, "snapshot_id").agg(expr("count(*) AS row_count"))


def audit_load(
    received: DataFrame,
    staged: DataFrame,
    written: DataFrame,
    reconciliation: DataFrame,
    feed: Feed,
    scope: Sequence[str] = (),
    set_aside: DataFrame | None = None,
) -> DataFrame:
    """Return each snapshot's row count, ``staged_rows``, outcomes, highest opened id and ``FAILURE_METRICS``.

    ``received`` holds each snapshot's raw ``row_count``, and ``written`` holds the versions with their
    ``part``. Each table is scanned once.
    """
    by = [*scope, "snapshot_id"]
    metric_dfs = [
        received,
        _audit_rows(staged, by),
        reconciliation.select(*by, "missing", "surplus"),
        _audit_versions(written, feed, scope),
        (staged.where("false") if set_aside is None else set_aside).selectExpr(
            *by, "1L AS set_aside"
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    metric_columns = [name for name in combined.columns if name not in by]
    return (
        combined.groupBy(*by)
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns])
        .selectExpr(
            "*",
            "row_count - staged_rows AS lost_in_staging",
            "staged_rows - set_aside - opened AS unchanged",
        )
    )


def _audit_rows(staged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``staged_rows`` and rows with a duplicate row number (``repeated_rows``) per row number bucket."""
    offset = f"pmod(row_no, {ROW_NUMBERS_PER_GROUP})"
    conditions = {
        f"_rows_{index}": f"coalesce({offset}, 0) = {index}"
        for index in range(ROW_NUMBERS_PER_GROUP)
    }
    duplicate_count = " + ".join(f"IF({name} > 1, {name}, 0)" for name in conditions)
    bucket_counts = staged.groupBy(*by, expr(f"row_no - {offset}")).agg(
        *counts(**conditions)
    )
    return bucket_counts.selectExpr(
        *by,
        f"{' + '.join(conditions)} AS staged_rows",
        f"{duplicate_count} AS repeated_rows",
    )


def _audit_versions(written: DataFrame, feed: Feed, scope: Sequence[str]) -> DataFrame:
    """Count each snapshot's opened and deleted versions by reason, and the invalid versions it changed first."""
    version_window = Window.partitionBy(feed.record_id, "version", *scope).orderBy(
        "valid_from"
    )
    flagged = written.drop(*feed.values).withColumns(
        {
            "is_repeat": row_number().over(version_window) > 1,
            "lacks_value": expr(
                " OR ".join(f"{name} IS NULL" for name in feed.required_columns)
            ),
            "valid_from": coalesce("valid_from", lit(STORED)),
        }
    )
    openings = {
        reason.lower(): f"opens AND reason = '{reason}'"
        for reason in (CORRECTED, *INSERTIONS)
    }
    deletions = {reason.lower(): f"reason = '{reason}'" for reason in DELETIONS}
    is_first = f"(opens OR part = '{ENDED}')"
    failures = {
        "repeated_versions": f"{is_first} AND is_repeat",
        "incomplete_versions": f"{is_first} AND lacks_value",
    }
    return (
        temporal.to_version_events(flagged)
        .where(f"NOT (opens AND part = '{ENDED}')")
        .groupBy(*scope, "snapshot_id")
        .agg(
            *counts(opened="opens", **openings, **deletions, **failures),
            expr(f"max(IF(opens, {feed.record_id}, NULL)) AS highest_opened_id"),
        )
    )
