"""Helpers for a feed's ordered sequence of snapshot ids.

The sequence grows with time rather than data volume, so it is embedded in query plans as an array literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array

# More than two centuries of daily snapshots, or ten years of hourly ones.
MAX_SNAPSHOTS = 100_000

# Number of snapshots aggregated together, pivoted to one column each.
BLOCK_SIZE = 8


def collect_snapshot_ids(df: DataFrame, column: str = "snapshot_id") -> list[int]:
    """Collect the distinct non-null snapshot ids from a column or SQL expression, in ascending order."""
    id_rows = (
        df.selectExpr(f"{column} AS id")
        .where("id IS NOT NULL")
        .distinct()
        .take(MAX_SNAPSHOTS + 1)
    )
    return validate_snapshot_ids(sorted(row.id for row in id_rows))


def snapshot_ids_aggregate() -> Column:
    """Return an aggregate that collects the sorted snapshot ids during an existing pass over the data."""
    return F.slice(sort_array(collect_set("snapshot_id")), 1, MAX_SNAPSHOTS + 1)


def validate_snapshot_ids(ids: Sequence[int]) -> list[int]:
    if len(ids) > MAX_SNAPSHOTS:
        raise ValueError(
            f"Over {MAX_SNAPSHOTS} ids are too many to be the snapshots of one feed"
        )
    return list(ids)


def history_snapshot_ids(history: DataFrame) -> list[int]:
    """Return the snapshot ids at which a version opened or closed, in ascending order."""
    return collect_snapshot_ids(history, "explode(array(valid_from, valid_to))")


def to_sql_array(ids: Sequence[int]) -> str:
    """Format the ids as a SQL array literal."""
    return f"CAST(array({', '.join(map(str, ids))}) AS array<bigint>)"


def with_next_snapshot_id(df: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Add ``next_snapshot_id``, which is null for rows in the last snapshot."""
    return df.selectExpr("*", f"{_offset_snapshot_sql(ids, 1)} AS next_snapshot_id")


def previous_snapshot_sql(ids: Sequence[int]) -> str:
    """Return SQL for a row's previous snapshot id, which is null for the first snapshot."""
    return _offset_snapshot_sql(ids, -1)


def exclude_first_snapshot(df: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Filter out the first snapshot, which has no predecessor to compare against."""
    return df.where(f"snapshot_id > {ids[0]}") if ids else df


def explode_comparison_sides(df: DataFrame) -> DataFrame:
    """Emit each row once per snapshot comparison it belongs to.

    A comparison is identified by its later snapshot id. A row is on the new side (``is_new``) for
    its own ``snapshot_id`` and on the old side for its ``next_snapshot_id``, if there is one.
    """
    passthrough = [
        f"`{name}`"
        for name in df.columns
        if name not in ("snapshot_id", "next_snapshot_id")
    ]
    return (
        df.selectExpr("*", "explode(array(true, false)) AS is_new")
        .selectExpr(
            "IF(is_new, snapshot_id, next_snapshot_id) AS snapshot_id",
            "is_new",
            *passthrough,
        )
        .where("snapshot_id IS NOT NULL")
    )


def snapshot_index_sql(ids: Sequence[int]) -> str:
    """Return SQL for the 0-based index of a row's snapshot in ``ids``."""
    return f"(int(array_position({to_sql_array(ids)}, snapshot_id)) - 1)"


def explode_to_blocks(
    df: DataFrame, ids: Sequence[int], first_index: str, last_index: str
) -> DataFrame:
    """Emit each row once per ``_block`` of snapshots that overlaps its range of snapshot indexes.

    A block is identified by its first index. Aggregating into one column for each of its :func:`slots`
    shuffles a row roughly once, rather than once per snapshot it affects.
    """
    if len(ids) <= BLOCK_SIZE:
        return df.selectExpr("*", "0 AS _block")
    first_block = f"{first_index} - {first_index} % {BLOCK_SIZE}"
    return df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_index}, {BLOCK_SIZE})) AS _block"
    )


def slots(ids: Sequence[int]) -> range:
    return range(min(len(ids), BLOCK_SIZE) or 1)


def unpivot_blocks(
    blocks: DataFrame, ids: Sequence[int], keep: Sequence[str], **columns: Sequence[str]
) -> DataFrame:
    """Unpivot each block into one row per ``snapshot_id``. ``columns`` maps output names to per-slot columns."""
    stack_args = ", ".join(
        f"{slot}, {', '.join(names)}"
        for slot, names in zip(slots(ids), zip(*columns.values()))
    )
    return (
        blocks.selectExpr(
            "_block",
            *keep,
            f"stack({len(slots(ids))}, {stack_args}) AS (_slot, {', '.join(columns)})",
        )
        .where(f"_block + _slot < {len(ids)}")
        .selectExpr(
            f"get({to_sql_array(ids)}, _block + _slot) AS snapshot_id", *keep, *columns
        )
    )


def _offset_snapshot_sql(ids: Sequence[int], offset: int) -> str:
    return f"get({to_sql_array(ids)}, {snapshot_index_sql(ids)} + {offset})"
