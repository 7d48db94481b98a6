"""Store history as incremental changes per load, so that unchanged rows are never rewritten.

A load writes each affected version, with its fingerprints, to one of three parts. Storage is
append-only: a version remains open until a later load records it as ended.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from snaptrail.feed import FINGERPRINT_TYPES, Feed
from snaptrail.functions.hashing import fingerprint_to_hex
from snaptrail.operators.skew import skew_safe_join
from snaptrail.operators.staging import with_fingerprints

# Versions opened by this load and still open when it finishes.
OPEN = "open"
# Versions opened by this load and closed by a later snapshot in the same load.
CLOSED = "closed"
# Versions left open by an earlier load and closed by this one.
ENDED = "ended"


def stored_types(feed: Feed) -> dict[str, str]:
    return feed.history_types | FINGERPRINT_TYPES


def to_history_parts(
    history: DataFrame, feed: Feed, scope: Sequence[str] = ()
) -> DataFrame:
    """Add fingerprints and ``part`` to an external history, leaving its rows otherwise unchanged.

    A version is considered open only if it is current and is its record's latest version.
    """
    record_key = [*scope, feed.record_id]
    stale_current = (
        history.groupBy(*record_key)
        .agg(
            expr("max(version) AS highest"),
            expr("min(IF(is_current, version, NULL)) AS lowest_current"),
        )
        .where("lowest_current < highest")
    )
    part = expr(
        f"IF(is_current AND version = coalesce(highest, version), '{OPEN}', '{CLOSED}') AS part"
    )
    return with_fingerprints(
        skew_safe_join(history, stale_current, record_key), feed
    ).select(*scope, *stored_types(feed), part)


def filter_open_versions(
    opened: DataFrame, ended: DataFrame, feed: Feed, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the versions in open parts that do not appear in any ended part."""
    return opened.join(ended, [*scope, feed.record_id, "version"], "left_anti").select(
        *opened.columns
    )


def build_change_feed(versions: DataFrame, feed: Feed) -> DataFrame:
    """Convert stored parts to one row per version open or close event, with its ``action`` and ``reason``."""
    events = f"""stack(2,
        IF(part = '{ENDED}', NULL, valid_from), 'OPEN', open_reason,
        IF(part = '{OPEN}', NULL, valid_to), 'CLOSE', close_reason
    ) AS (snapshot_id, action, reason)"""
    payload = struct(
        "source_row",
        *feed.values,
        *(fingerprint_to_hex(name).alias(name) for name in FINGERPRINT_TYPES),
    )
    return (
        versions.select(
            expr(events), feed.record_id, "version", payload.alias("stored")
        )
        .where("snapshot_id IS NOT NULL")
        .select(
            "snapshot_id", "action", feed.record_id, "version", "reason", "stored.*"
        )
    )
