"""Analyze the changes inferred by the snapshot diff and evaluate their accuracy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from snaptrail.feed import Feed
from snaptrail.functions.measures import TOTAL_TYPE
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, timeline
from snaptrail.operators.skew import Windows, apply_per_group
from snaptrail.operators.staging import clean, key_fingerprint, stage
from snaptrail.sources import scratch


def infer_corrections(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per inferred correction, with its key and ``old`` and ``new`` structs.

    Each struct holds the ``row_no`` and the correctable values.
    """
    correctable_cols = ", ".join(feed.correctable)
    side_structs = [
        expr(
            f"max(IF({side}_left > 0, struct({side}_last_row AS row_no, {correctable_cols}), NULL)) AS {side}"
        )
        for side in ("old", "new")
    ]
    changed = _count_compared_contents(raw, feed, last_rows=True).where(
        diff.HAS_LEFTOVERS
    )
    per_key = changed.groupBy("snapshot_id", *feed.key).agg(
        *diff.unmatched_aggregates(), *side_structs
    )
    return per_key.where(diff.IS_CORRECTION).drop("old_left", "new_left")


def find_ambiguous_keys(raw: DataFrame) -> DataFrame:
    """Return keys whose changed movements could not be paired, with each side's row count and total amount."""
    totals = [
        expr(
            f"CAST(sum(amount * nullif({side}_left, 0)) AS {TOTAL_TYPE}) AS {side}_total"
        )
        for side in ("old", "new")
    ]
    return (
        _count_compared_contents(raw, MOVEMENTS)
        .where(diff.HAS_LEFTOVERS)
        .groupBy("snapshot_id", *MOVEMENTS.key)
        .agg(*diff.unmatched_aggregates(), *totals)
        .where(diff.IS_AMBIGUOUS)
        .withColumnsRenamed({"old_left": "old_rows", "new_left": "new_rows"})
        .selectExpr("*", "(old_total = new_total) IS TRUE AS totals_agree")
    )


def compare_keys(
    raw: DataFrame, feed: Feed, candidate_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the outcome counts for each named candidate key. Row contents are matched only once."""
    has_changed = expr(diff.HAS_LEFTOVERS)
    key_structs = [
        struct(
            lit(name).alias("key_name"),
            when(has_changed, key_fingerprint(feed, columns)).alias("key_hash"),
        )
        for name, columns in candidate_keys.items()
    ]
    match_counts = _count_compared_contents(raw, feed).select(
        "*", inline(array(*key_structs))
    )
    return diff.count_outcomes(match_counts, ["key_name"]).drop("row_count")


def number_duplicates(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return rows with a duplicate key in their snapshot, numbered within each group of identical rows."""
    key_cols = [*diff.KEY, "snapshot_id"]
    content_cols = [*key_cols, "content_hash"]

    def number_occurrences(rows: DataFrame, windows: Windows) -> DataFrame:
        duplicates = windows.totals(rows, key_cols, {"key_rows": count("*")}).where(
            "key_rows > 1"
        )
        counted = windows.totals(
            duplicates,
            content_cols,
            {"copies": count("*"), "first_row_no": F.min("row_no")},
        )
        return windows.position(counted, content_cols, ["row_no"], "occurrence").select(
            "snapshot_id", "row_no", "key_rows", "copies", "occurrence", "first_row_no"
        )

    fingerprints = scratch.save(
        stage(raw, feed).select("key_hash.*", "snapshot_id", "content_hash", "row_no")
    )
    return apply_per_group(fingerprints, key_cols, number_occurrences)


def evaluate_inference_accuracy(raw: DataFrame, feed: Feed) -> DataFrame:
    """Evaluate the diff, which ignores ids, using a feed's source ids as ground truth.

    A pair is correct if its ids are equal. An unpaired row is correct if its id is absent from the other snapshot.
    """
    rows = diff.save_comparable(
        stage(raw, feed), f"struct(row_no, {feed.source_id} AS id)"
    )
    is_pair = "old_row IS NOT NULL AND new_row IS NOT NULL"
    # Pre-aggregate so that the join sees one row per id, even for heavily duplicated ids.
    outcome_counts = (
        timeline.exclude_first_snapshot(diff.pair_rows(rows), rows.measured["ids"])
        .selectExpr(
            "snapshot_id",
            "outcome",
            "old_row.id = new_row.id AS ids_agree",
            f"IF({is_pair}, NULL, coalesce(old_row.id, new_row.id)) AS lone_id",
        )
        .groupBy("snapshot_id", "outcome", "ids_agree", "lone_id")
        .count()
    )
    id_presence = (
        timeline.explode_comparison_sides(rows.frame)
        .groupBy("snapshot_id", col("this_row.id").alias("lone_id"))
        .agg(expr("min(is_new) = max(is_new) AS on_one_side"))
    )
    predicates = {"right": "IS TRUE", "wrong": "IS FALSE", "unknown": "IS NULL"}
    return (
        outcome_counts.join(id_presence, ["snapshot_id", "lone_id"], "left")
        .withColumn("is_right", coalesce("ids_agree", "on_one_side"))
        .groupBy("snapshot_id", "outcome")
        .agg(
            expr("sum(count) AS results"),
            *[
                expr(f"sum(IF(is_right {test}, count, 0)) AS {name}_results")
                for name, test in predicates.items()
            ],
        )
    )


def _count_compared_contents(
    raw: DataFrame, feed: Feed, last_rows: bool = False
) -> DataFrame:
    """Count content matches by value rather than by fingerprint, for every snapshot except the first."""
    ids = timeline.collect_snapshot_ids(raw)
    return timeline.exclude_first_snapshot(
        diff.count_content_matches(clean(raw, feed), feed.values, ids, last_rows), ids
    )
