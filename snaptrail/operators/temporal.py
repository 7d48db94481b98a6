"""Query an SCD Type 2 history. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from snaptrail.feed import Feed


def valid_at(snapshot: int | str) -> str:
    """Return a SQL predicate for versions valid at a snapshot, given as an id or a SQL expression."""
    return f"(valid_from <= {snapshot} AND (valid_to IS NULL OR valid_to > {snapshot}))"


def to_version_events(history: DataFrame) -> DataFrame:
    """Unpivot versions into open and close events, adding ``snapshot_id``, ``opens`` and ``reason``."""
    events_sql = "stack(2, valid_from, true, open_reason, valid_to, false, close_reason) AS (snapshot_id, opens, reason)"
    return history.selectExpr("*", events_sql).where("snapshot_id IS NOT NULL")


def current(history: DataFrame, feed: Feed) -> DataFrame:
    """Return the record id, version number and business columns of the current versions."""
    return history.where("is_current").select(feed.record_id, "version", *feed.values)


def as_of(history: DataFrame, snapshot_id: int, feed: Feed) -> DataFrame:
    """Return the state of all records as of a snapshot."""
    return history.where(valid_at(snapshot_id)).selectExpr(
        f"bigint({snapshot_id}) AS as_of", feed.record_id, "version", *feed.values
    )


def nth_latest_snapshot(history: DataFrame, n: int) -> int:
    """Return the nth latest snapshot id that opened a version, the earliest if there are fewer, or 0 if none."""
    latest = history.select("valid_from").distinct().orderBy(desc("valid_from")).take(n)
    return latest[-1].valid_from if latest else 0


def roll_back(history: DataFrame, snapshot_id: int) -> DataFrame:
    """Roll the history back to a snapshot, dropping versions opened after it and reopening those closed after it."""
    should_reopen = f"valid_to > {snapshot_id}"
    return history.where(f"valid_from <= {snapshot_id}").withColumns(
        {
            "valid_to": expr(f"IF({should_reopen}, NULL, valid_to)"),
            "close_reason": expr(f"IF({should_reopen}, NULL, close_reason)"),
            "is_current": expr(f"IF({should_reopen}, true, is_current)"),
        }
    )


def trace_lineage(history: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Join each version to the unmodified source row that opened it."""
    source_columns = [field.source for field in feed.fields]
    versions = history.select(
        feed.record_id, "version", "open_reason", "valid_from", "source_row"
    )
    source_rows = raw.selectExpr(
        "snapshot_id AS valid_from", "row_no AS source_row", *source_columns
    )
    return versions.join(source_rows, ["source_row", "valid_from"]).select(
        *versions.columns, *source_columns
    )


def net_changes(history: DataFrame, since_snapshot_id: int, feed: Feed) -> DataFrame:
    """Return each record's net ``change`` since a snapshot, with its ``old`` and ``new`` versions.

    ``old`` and ``new`` are structs of ``version`` and ``content``, or null if the record did not exist.
    """
    version_struct = f"struct(version, struct({', '.join(feed.values)}) AS content)"
    change_type = """
        CASE WHEN old IS NULL THEN 'ADDED'
             WHEN new IS NULL THEN 'REMOVED'
             WHEN old.content = new.content THEN 'REVERTED'
             ELSE 'CHANGED'
        END"""
    return (
        history.where(f"is_current OR {valid_at(since_snapshot_id)}")
        .groupBy(feed.record_id)
        .agg(
            expr(
                f"max(IF({valid_at(since_snapshot_id)}, {version_struct}, NULL)) AS old"
            ),
            expr(f"max(IF(is_current, {version_struct}, NULL)) AS new"),
        )
        .where("NOT old.version <=> new.version")
        .selectExpr(feed.record_id, f"{change_type} AS change", "old", "new")
    )


def version_trails(history: DataFrame, feed: Feed, **columns: str) -> DataFrame:
    """Return one row per record with ``columns`` collected in version order and the last version's status.

    A record gains at most one version per snapshot, which bounds the array sizes.
    """
    # Wrap the values in a struct so that collect_list preserves nulls.
    fields_sql = ", ".join(
        dict.fromkeys(
            ["version", "valid_to", "close_reason", "is_current", *columns.values()]
        )
    )
    return (
        history.groupBy(feed.record_id)
        .agg(expr(f"sort_array(collect_list(struct({fields_sql}))) AS trail"))
        .selectExpr(
            feed.record_id,
            "bigint(size(trail)) AS versions",
            *[f"trail.{column} AS {name}" for name, column in columns.items()],
            "element_at(trail, -1).valid_to AS last_valid_to",
            "element_at(trail, -1).close_reason AS last_close_reason",
            "element_at(trail, -1).is_current AS is_current",
        )
    )
