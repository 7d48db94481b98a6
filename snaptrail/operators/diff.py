"""Compare consecutive full snapshots of rows that have no id.

The k-th occurrence of a row in one snapshot matches its k-th occurrence in the next as UNCHANGED.
Unmatched rows are counted per candidate key. Exactly one on each side is a CORRECTED pair; unmatched
rows on only one side are NEW or DELETED; anything else is ambiguous and left unpaired.

All comparisons run together, each identified by the id of its later snapshot. :func:`pair_rows` returns
row-level matches. When counts are enough, :func:`count_content_matches` and :func:`count_outcomes`
avoid a sort, and partial aggregation handles skew from heavily duplicated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, struct

from snaptrail.feed import Feed
from snaptrail.functions.hashing import FINGERPRINT_TYPE, FINGERPRINT_FIELDS
from snaptrail.functions.measures import alias_columns, sum_expressions
from snaptrail.operators import timeline
from snaptrail.operators.skew import (
    Windows,
    aggregate_high_cardinality,
    apply_per_group,
)
from snaptrail.operators.staging import stage
from snaptrail.outcomes import (
    CORRECTED,
    DELETED,
    DELETED_AMBIGUOUS,
    NEW,
    NEW_AMBIGUOUS,
    UNCHANGED,
)
from snaptrail.sources import scratch

# The key fingerprint, flattened into two columns, which Spark sorts and hashes faster than a struct.
KEY = FINGERPRINT_FIELDS

# Predicates on a key's old and new unmatched row counts within one comparison.
HAS_LEFTOVERS = "(old_left > 0 OR new_left > 0)"
IS_CORRECTION = "(old_left = 1 AND new_left = 1)"
IS_AMBIGUOUS = "(old_left > 0 AND new_left > 0 AND old_left + new_left > 2)"


def select_diff_columns(
    staged: DataFrame, row_expr: str, keep: Sequence[str]
) -> DataFrame:
    """Select only the columns :func:`match_identical_rows` needs, to avoid shuffling the value columns."""
    return staged.selectExpr(
        "key_hash.*", *keep, "content_hash", "snapshot_id", f"{row_expr} AS this_row"
    )


def save_comparable(
    staged: DataFrame,
    row_expr: str = "row_no",
    keep: Sequence[str] = (),
    ids: Sequence[int] | None = None,
) -> scratch.Saved:
    """Materialize the diff columns of staged rows, so that they are read and cleaned only once.

    ``row_expr`` is a SQL expression that identifies and orders the rows of a snapshot. To include extra
    values, use a struct whose first field is the row number. ``ids`` is the snapshot sequence and
    defaults to the ids found in the data, which are also exposed as ``measured["ids"]``.
    """
    saved = scratch.save(
        select_diff_columns(staged, row_expr, keep),
        ids=timeline.snapshot_ids_aggregate(),
    )
    observed_ids = timeline.validate_snapshot_ids(saved.measured["ids"])
    return saved.narrowed(
        timeline.with_next_snapshot_id(
            saved.frame, observed_ids if ids is None else ids
        )
    )


def pair_rows(rows: scratch.Saved, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair or unpaired row, with ``KEY``, ``by``, snapshot_id, old_row, new_row and outcome.

    ``rows`` is the output of :func:`save_comparable`. Rows are compared only within the same ``by`` group.
    """
    key = [*KEY, *by]

    def match_and_classify(group_rows: DataFrame, windows: Windows) -> DataFrame:
        classified = judge(match_identical_rows(group_rows, key, windows), key, windows)
        return classified.where(
            f"outcome != '{CORRECTED}' OR new_row IS NOT NULL"
        ).selectExpr(
            *key,
            "snapshot_id",
            f"IF(outcome = '{CORRECTED}', last_old_left, old_row) AS old_row",
            "new_row",
            "outcome",
        )

    return apply_per_group(rows, key, match_and_classify)


def match_identical_rows(
    rows: DataFrame, key: Sequence[str], windows: Windows
) -> DataFrame:
    """Match identical rows in consecutive snapshots by their ``occurrence`` number among duplicates.

    Each input row, identified by ``this_row``, is emitted as a ``new_row`` with its matching ``old_row``,
    if any. A row absent from the next snapshot is also emitted for that snapshot as an unmatched ``old_row``.
    """
    content_cols = [*key, "content_hash"]
    numbered = windows.position(
        rows, [*content_cols, "snapshot_id"], ["this_row"], "occurrence"
    )
    # Partitioning by occurrence limits each window to one row per snapshot, regardless of the duplicate count.
    occurrence_window = Window.partitionBy(*content_cols, "occurrence").orderBy(
        "snapshot_id"
    )
    linked = numbered.withColumns(
        {
            "awaited_at": lag("next_snapshot_id").over(occurrence_window),
            "earlier_row": lag("this_row").over(occurrence_window),
            "seen_again_at": lead("snapshot_id").over(occurrence_window),
        }
    )
    not_in_next = (
        "next_snapshot_id IS NOT NULL AND NOT seen_again_at <=> next_snapshot_id"
    )
    return linked.selectExpr(
        "*", f"explode(IF({not_in_next}, array(true, false), array(true))) AS is_new"
    ).selectExpr(
        *content_cols,
        "occurrence",
        "IF(is_new, snapshot_id, next_snapshot_id) AS snapshot_id",
        "CASE WHEN NOT is_new THEN this_row WHEN awaited_at = snapshot_id THEN earlier_row END AS old_row",
        "IF(is_new, this_row, NULL) AS new_row",
    )


def judge(matched: DataFrame, key: Sequence[str], windows: Windows) -> DataFrame:
    """Add the ``outcome`` to the result of :func:`match_identical_rows`. A correction remains two rows."""
    counted = windows.totals(
        matched,
        [*key, "snapshot_id"],
        {
            "old_left": expr("count(IF(new_row IS NULL, 1, NULL))"),
            "new_left": expr("count(IF(old_row IS NULL, 1, NULL))"),
            "last_old_left": expr("max(IF(new_row IS NULL, old_row, NULL))"),
        },
    )
    outcome = f"""
        CASE WHEN old_row IS NOT NULL AND new_row IS NOT NULL THEN '{UNCHANGED}'
             WHEN {IS_CORRECTION} THEN '{CORRECTED}'
             WHEN {IS_AMBIGUOUS} THEN IF(old_row IS NULL, '{NEW_AMBIGUOUS}', '{DELETED_AMBIGUOUS}')
             ELSE IF(old_row IS NULL, '{NEW}', '{DELETED}')
        END"""
    return counted.withColumn("outcome", expr(outcome))


def count_content_matches(
    rows: DataFrame, content: Sequence[str], ids: Sequence[int], last_rows: bool = False
) -> DataFrame:
    """Count ``unchanged`` and unmatched (``old_left``, ``new_left``) rows per comparison and content.

    Duplicates are matched in order, so a single unmatched row is always the last occurrence. ``last_rows``
    adds the row number of each side's last occurrence, as ``old_last_row`` and ``new_last_row``.
    """
    measures = (
        {"copies": "count", "last_row": "max"} if last_rows else {"copies": "count"}
    )
    # A block's first comparison also needs the snapshot before the block, in slot -1.
    slots = [-1, *timeline.slots(ids)]
    aggregates, side_cols = {}, {}
    for measure, agg_func in measures.items():
        slot_cols = [f"{measure}_{slot + 1}" for slot in slots]
        for slot, name in zip(slots, slot_cols):
            aggregates[name] = expr(
                f"{agg_func}(IF(_step = _block + {slot}, row_no, NULL))"
            )
        side_cols[f"old_{measure}"], side_cols[f"new_{measure}"] = (
            slot_cols[:-1],
            slot_cols[1:],
        )

    indexed = rows.selectExpr(
        *content, "row_no", f"{timeline.snapshot_index_sql(ids)} AS _step"
    )
    exploded = timeline.explode_to_blocks(
        indexed, ids, "_step", f"least(_step + 1, {len(ids) - 1})"
    )
    return (
        timeline.unpivot_blocks(
            _aggregate_per_block(exploded, content, alias_columns(aggregates)),
            ids,
            content,
            **side_cols,
        )
        .where("old_copies > 0 OR new_copies > 0")
        .selectExpr(
            "*",
            "least(old_copies, new_copies) AS unchanged",
            "greatest(old_copies - new_copies, 0) AS old_left",
            "greatest(new_copies - old_copies, 0) AS new_left",
        )
    )


def unmatched_aggregates() -> list[Column]:
    """Return aggregates that sum a key's unmatched row counts from :func:`count_content_matches`."""
    return sum_expressions(old_left="old_left", new_left="new_left")


def count_outcomes(
    copies: DataFrame, by: Sequence[str] = (), key: str = "key_hash"
) -> DataFrame:
    """Aggregate :func:`count_content_matches` into a row count and six outcome counts per comparison.

    ``by`` adds grouping columns, which must not split a key's rows across groups.
    """
    # Fully matched contents need no key, so nulling it lets them be combined before the shuffle.
    changed_key = expr(f"IF({HAS_LEFTOVERS}, {key}, NULL)")
    per_key = copies.groupBy(*by, "snapshot_id", changed_key).agg(
        *sum_expressions(unchanged="unchanged"), *unmatched_aggregates()
    )
    totals = sum_expressions(
        row_count="unchanged + new_left",
        unchanged="unchanged",
        corrected=f"IF({IS_CORRECTION}, 1, 0)",
        new="IF(old_left = 0, new_left, 0)",
        deleted="IF(new_left = 0, old_left, 0)",
        new_ambiguous=f"IF({IS_AMBIGUOUS}, new_left, 0)",
        deleted_ambiguous=f"IF({IS_AMBIGUOUS}, old_left, 0)",
    )
    return per_key.groupBy(*by, "snapshot_id").agg(*totals)


def diff_snapshots(raw: DataFrame, feed: Feed) -> DataFrame:
    """Classify every raw row against the previous snapshot, returning old_row_no, new_row_no and outcome."""
    pairs = pair_rows(save_comparable(stage(raw, feed)))
    return pairs.selectExpr(
        "snapshot_id", "old_row AS old_row_no", "new_row AS new_row_no", "outcome"
    )


def summarize_changes(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each raw snapshot's row count and outcome counts relative to the previous snapshot."""
    return count_outcomes(
        count_content_matches(
            stage(raw, feed),
            ["key_hash", "content_hash"],
            timeline.collect_snapshot_ids(raw),
        )
    )


def _aggregate_per_block(
    rows: DataFrame, by: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate within blocks, flattening fingerprints because hash aggregation is much faster without structs."""
    hash_cols = [
        name for name, dtype in rows.dtypes if name in by and dtype == FINGERPRINT_TYPE
    ]
    flat_cols = {
        f"_{name}_{field}": col(f"{name}.{field}")
        for name in hash_cols
        for field in FINGERPRINT_FIELDS
    }
    struct_cols = {
        name: struct(
            *[col(f"_{name}_{field}").alias(field) for field in FINGERPRINT_FIELDS]
        )
        for name in hash_cols
    }
    key = [*flat_cols, *[name for name in by if name not in hash_cols]]
    return aggregate_high_cardinality(
        rows.withColumns(flat_cols).drop(*hash_cols), key, aggregates, ["_block"]
    ).withColumns(struct_cols)
