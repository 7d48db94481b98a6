"""Generic data quality checks. Parquet does not enforce constraints, so these report violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    replace,
    when,
)

from snaptrail.functions.measures import counts, sum_expressions
from snaptrail.operators import timeline

ESCAPE = "\x01"
NEXT_TEXT = ESCAPE + ","
NO_TEXT = ESCAPE + "-"
# Unroll comparisons for up to this many snapshots, since lambdas prevent whole-stage code generation.
SPELLED_OUT_IDS = 32


def compare_counts(
    expected: DataFrame, actual: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``expected_rows`` and ``actual_rows`` for every value of ``by`` in either table."""
    combined = expected.selectExpr(*by, "true AS expected").unionByName(
        actual.selectExpr(*by, "false AS expected")
    )
    return combined.groupBy(*by).agg(
        *counts(expected_rows="expected", actual_rows="NOT expected")
    )


def count_mismatch_aggregates() -> list[Column]:
    """Return aggregates over :func:`compare_counts` for the actual table's ``missing`` and ``surplus`` rows."""
    return sum_expressions(
        missing="greatest(expected_rows - actual_rows, 0)",
        surplus="greatest(actual_rows - expected_rows, 0)",
    )


def reconcile(
    expected: DataFrame, actual: DataFrame, by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compare two tables by value, counting duplicates and using null-safe equality.

    For each ``by`` group, return both row counts and the ``missing`` and ``surplus`` counts for ``actual``.
    """
    row_counts = sum_expressions(
        expected_rows="expected_rows", actual_rows="actual_rows"
    )
    return (
        compare_counts(expected, actual, [*by, *values])
        .groupBy(*by)
        .agg(*row_counts, *count_mismatch_aggregates())
    )


def reconcile_snapshots(
    snapshots: DataFrame,
    versions: DataFrame,
    ids: Sequence[int],
    values: Sequence[str],
    few_duplicates: bool = False,
) -> DataFrame:
    """Count ``missing`` and ``surplus`` rows in the versions valid at each snapshot in ``ids``.

    Rows are compared by value, so this also guards against fingerprint collisions.
    Set ``few_duplicates`` if no row is duplicated often enough to cause skew. Rows are then shuffled
    directly, since partial aggregation within each file split would barely reduce the row count.
    """

    def count_ids_before(bound: str) -> str:
        if 0 < len(ids) <= SPELLED_OUT_IDS:
            return (
                "("
                + " + ".join(
                    f"IF({snapshot_id}L < {bound}, 1, 0)" for snapshot_id in ids
                )
                + ")"
            )
        return f"size(filter({timeline.to_sql_array(ids)}, id -> id < {bound}))"

    snapshot_index = timeline.snapshot_index_sql(ids)
    expected = snapshots.selectExpr(
        *values,
        f"{snapshot_index} AS _first",
        f"{snapshot_index} AS _last",
        "1 AS _sign",
    )
    last_index = (
        f"IF(is_current, {len(ids)}, {count_ids_before('valid_to')}) - 1 AS _last"
    )
    actual = versions.selectExpr(
        *values,
        f"{count_ids_before('valid_from')} AS _first",
        last_index,
        "-1 AS _sign",
    )
    combined = timeline.explode_to_blocks(
        expected.union(actual.where("_first <= _last")), ids, "_first", "_last"
    )
    deltas = {
        f"_net_{n}": f"IF(_block + {n} BETWEEN _first AND _last, _sign, 0)"
        for n in timeline.slots(ids)
    }
    packed = combined.select(
        "_first", "_last", "_sign", *_pack_string_columns(combined, values), "_block"
    )
    keys = [col(f"`{name}`") for name in packed.columns[3:]]
    net_counts = (
        (packed.repartition(*keys) if few_duplicates else packed)
        .groupBy(*keys)
        .agg(*sum_expressions(**deltas))
    )
    return (
        timeline.unpivot_blocks(net_counts, ids, [], net=list(deltas))
        .groupBy("snapshot_id")
        .agg(*sum_expressions(missing="greatest(net, 0)", surplus="greatest(-net, 0)"))
    )


def _pack_string_columns(rows: DataFrame, values: Sequence[str]) -> list[Column | str]:
    """Return the value columns with all strings losslessly concatenated into one, to reduce shuffle size."""

    def escape_column(name: str) -> Column:
        escaped = when(
            col(name).contains(ESCAPE), replace(name, lit(ESCAPE), lit(2 * ESCAPE))
        )
        return coalesce(escaped, name, lit(NO_TEXT))

    string_cols = [
        name for name, dtype in rows.dtypes if name in values and dtype == "string"
    ]
    other_cols = [name for name in values if name not in string_cols]
    return (
        [
            *other_cols,
            concat_ws(NEXT_TEXT, *map(escape_column, string_cols)).alias("_texts"),
        ]
        if string_cols
        else other_cols
    )


def reconcile_with_current(
    snapshots: DataFrame, current: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Compare the current state with every snapshot, by row count and by value."""
    always_valid = current.selectExpr(
        *values, "-1L AS valid_from", "bigint(NULL) AS valid_to", "true AS is_current"
    )
    return (
        reconcile_snapshots(
            snapshots, always_valid, timeline.collect_snapshot_ids(snapshots), values
        )
        .withColumn("current_rows", current.agg(count("*")).scalar())
        .selectExpr(
            "snapshot_id",
            "current_rows + missing - surplus AS snapshot_rows",
            "current_rows",
            "missing",
            "surplus",
            "missing = 0 AND surplus = 0 AS reconciled",
        )
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null keys are excluded."""
    return (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(expr("count(*) AS row_count"))
        .where("row_count > 1")
    )


def null_rows(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the row count, null count and not-null check result for each required column."""
    return (
        rows.agg(
            expr("count(*) AS _rows"),
            *counts(**{name: f"`{name}` IS NULL" for name in required}),
        )
        .unpivot("_rows", list(required), "column_name", "null_rows")
        .selectExpr(
            "column_name", "_rows AS row_count", "null_rows", "null_rows = 0 AS passed"
        )
    )
