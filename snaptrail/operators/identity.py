"""Identity resolution: find history records that probably represent the same movement.

The snapshot diff misses two cases: a corrected key column, which looks like a deletion plus an
insertion, and a reinserted row, which gets a new id. This module does not modify the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from snaptrail.functions.hashing import fingerprint
from snaptrail.functions.measures import counts, sum_expressions
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.components import find_component_roots
from snaptrail.operators.skew import Windows, apply_per_group, with_totals
from snaptrail.outcomes import INSERTIONS, DELETIONS
from snaptrail.sources import scratch

IS_DELETION = f"close_reason IN {DELETIONS} AND valid_to IS NOT NULL"
IS_INSERTION = f"open_reason IN {INSERTIONS}"

# A key correction preserves the fixed columns and changes exactly one of the changeable columns.
FIXED_COLUMNS = ("client_id", "amount", "description")
CHANGEABLE_COLUMNS = ("movement_date", "product", "direction", "fund", "entity")


def find_key_corrections(history: DataFrame) -> DataFrame:
    """Find deletion/insertion pairs in a snapshot that differ in one key column and have no other match.

    Candidate pairs are counted, never materialized. With one column masked, a row's candidates are
    the matching rows on the other side, excluding those that were identical before masking.
    """
    events = (
        _get_deletions_and_insertions(
            history.where("client_id IS NOT NULL AND amount != 0")
        )
        .withColumn("block", fingerprint(["snapshot_id", *FIXED_COLUMNS]))
        .select(
            "block",
            "snapshot_id",
            "is_old",
            "record_id",
            "version",
            *CHANGEABLE_COLUMNS,
        )
    )
    return apply_per_group(scratch.save(events), ["block"], _match_one_column_apart)


def _match_one_column_apart(events: DataFrame, windows: Windows) -> DataFrame:
    candidates = _select_unique_candidates(
        _with_candidate_matches(_aggregate_by_content(events, windows), windows)
    )
    mutual_matches = candidates.groupBy("block", "pair").count().where("count = 2")
    return mutual_matches.selectExpr(
        "pair.snapshot_id",
        "pair.old.record_id AS old_record_id",
        "pair.old.version AS old_version",
        "pair.new.record_id AS new_record_id",
        "pair.new.version AS new_version",
        "pair.changed_column",
    )


def _aggregate_by_content(events: DataFrame, windows: Windows) -> DataFrame:
    """Group blocks that have both sides by content, keeping a row count and one record per side."""
    flagged = windows.totals(
        events, ["block"], {"has_old": F.max("is_old"), "all_old": F.min("is_old")}
    )
    record = "struct(record_id, version)"
    return (
        flagged.where("has_old AND NOT all_old")
        .groupBy("block", "snapshot_id", struct(*CHANGEABLE_COLUMNS).alias("content"))
        .agg(
            *counts(old_rows="is_old", new_rows="NOT is_old"),
            expr(f"min(IF(is_old, {record}, NULL)) AS old"),
            expr(f"min(IF(is_old, NULL, {record})) AS new"),
        )
    )


def _with_candidate_matches(contents: DataFrame, windows: Windows) -> DataFrame:
    """Explode by ``changed_column`` and add per-side aggregates of the rows matching on all other columns."""
    masked_fields = ", ".join(
        f"IF(changed_column = '{name}', NULL, content.{name})"
        for name in CHANGEABLE_COLUMNS
    )
    exploded = contents.selectExpr(
        "*", f"explode(array{CHANGEABLE_COLUMNS}) AS changed_column"
    )
    masked = exploded.selectExpr("*", f"struct({masked_fields}) AS rest")
    aggregates = {}
    for side in ("old", "new"):
        candidate = f"IF({side} IS NULL, NULL, struct(content, {side} AS record))"
        aggregates[f"{side}_alike"] = F.sum(f"{side}_rows")
        aggregates[f"{side}_lowest"] = expr(f"min({candidate})")
        aggregates[f"{side}_highest"] = expr(f"max({candidate})")
    return windows.totals(masked, ["block", "changed_column", "rest"], aggregates)


def _select_unique_candidates(matches: DataFrame) -> DataFrame:
    """Return the proposed ``pair`` for each deletion or insertion that has exactly one candidate."""

    def candidate_sql(side: str) -> str:
        # Besides a unique candidate, a side can only hold the row's own content, so pick the min or max that differs.
        return (
            f"IF({side}_lowest.content = content, {side}_highest, {side}_lowest).record"
        )

    stack_sql = f"""stack(2,
        true, old, new_alike - new_rows, old, {candidate_sql("new")},
        false, new, old_alike - old_rows, {candidate_sql("old")}, new
    ) AS (is_old, chooser, candidates, old, new)"""
    return (
        matches.selectExpr("block", "snapshot_id", "changed_column", stack_sql)
        .where("chooser IS NOT NULL AND candidates > 0")
        .groupBy("block", "is_old", "chooser")
        .agg(
            *sum_expressions(candidates="candidates"),
            expr("min(struct(snapshot_id, old, new, changed_column)) AS pair"),
        )
        .where("candidates = 1")
    )


def find_reinsertions(history: DataFrame) -> DataFrame:
    """Match insertions to the latest earlier deletion with the same values, breaking ties by lowest id."""
    events = _get_deletions_and_insertions(history).select(
        fingerprint(MOVEMENTS.values).alias("content_hash"),
        "snapshot_id",
        "is_old",
        "record_id",
        "version",
        expr(
            "IF(is_old, struct(snapshot_id, ~record_id AS inverted_id), NULL) AS deletion"
        ),
    )
    # Insertions sort first within a snapshot, so they only match deletions from earlier snapshots.
    order = ["snapshot_id", "is_old", "record_id"]
    with_last_deletion = apply_per_group(
        scratch.save(events),
        ["content_hash"],
        lambda rows, windows: windows.running(
            rows, ["content_hash"], order, maxima=["deletion"]
        ),
    )
    return with_last_deletion.where("NOT is_old AND deletion IS NOT NULL").selectExpr(
        "record_id",
        "version",
        "snapshot_id AS returned_at",
        "~deletion.inverted_id AS earlier_record_id",
        "deletion.snapshot_id AS deleted_at",
    )


def resolve_identities(history: DataFrame) -> DataFrame:
    """Group records connected by key corrections and reinsertions under their lowest record id."""
    edges = find_key_corrections(history).select("old_record_id", "new_record_id")
    edges = edges.union(
        find_reinsertions(history).select("earlier_record_id", "record_id")
    )
    members = (
        find_component_roots(edges)
        .selectExpr("explode(array(node, root)) AS record_id", "root")
        .distinct()
    )
    linked = with_totals(scratch.save(members), ["root"], records=count("*"))
    return (
        history.select("record_id")
        .distinct()
        .join(linked, "record_id", "left")
        .selectExpr(
            "record_id",
            "coalesce(root, record_id) AS identity_id",
            "coalesce(records, 1L) AS records",
        )
    )


def _get_deletions_and_insertions(history: DataFrame) -> DataFrame:
    """Return one row per deletion (``is_old``) or insertion, with the ``snapshot_id`` it occurred in."""
    return (
        history.selectExpr("*", "explode(array(true, false)) AS is_old")
        .where(f"IF(is_old, {IS_DELETION}, {IS_INSERTION})")
        .selectExpr("*", "IF(is_old, valid_to, valid_from) AS snapshot_id")
    )
