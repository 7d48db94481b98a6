"""Migrate an existing store to the ids that its source has started sending."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from snaptrail.errors import LoadError, ReconciliationFailed
from snaptrail.operators.checks import compare_counts
from snaptrail.operators.skew import with_position, with_totals
from snaptrail.operators.staging import clean
from snaptrail.plans.maintenance import versions_by_part, write_copy
from snaptrail.sources import scratch
from snaptrail.sources.store import Store, StoreState

ROW_KEY = ["row_no", "snapshot_id"]
VERSION_KEY = ["record_id", "version"]


def attach_ids(source: StoreState, latest_raw: DataFrame, target: Store) -> DataFrame:
    """Copy a store into an empty one whose feed adds an identifying field, and backfill that field.

    ``latest_raw`` holds the raw rows of the store's last snapshot, redelivered with ids. Each open
    version takes the id of the row that opened or matched it; closed versions and earlier rows get
    null. No snapshot is reloaded, and no version is opened, closed or renumbered. The copy is
    committed atomically, once its current state reconciles with ``latest_raw``.

    Returns the current records with a null or duplicate id, with the number of ``records`` sharing it.
    """
    feed, old_feed = target.feed, source.store.feed
    if (
        len(feed.identifying) != 1
        or set(feed.values) != {*old_feed.values, *feed.identifying}
        or old_feed.source_id
    ):
        raise ValueError(
            "The new feed must be the old one with one identifying field more"
        )
    if not source.loaded:
        raise LoadError(f"Nothing has been loaded into {source.store.path}")
    (id_field,) = [field for field in feed.fields if field.identifying]
    latest_raw = latest_raw.where(col("snapshot_id") == source.head)
    cleaned = clean(latest_raw, feed)
    ids_by_row = cleaned.select(*ROW_KEY, id_field.name)

    with scratch.scope():
        ids_by_version = (
            _rows_of_open_versions(source)
            .join(ids_by_row, "row_no")
            .select(*VERSION_KEY, id_field.name)
        )
        state = write_copy(
            source,
            target,
            raw=source.raw().join(
                latest_raw.select(*ROW_KEY, id_field.source), ROW_KEY, "left"
            ),
            staged=source.staged().join(ids_by_row, ROW_KEY, "left"),
            set_aside=source.set_aside().join(ids_by_row, ROW_KEY, "left"),
            history=versions_by_part(source).join(ids_by_version, VERSION_KEY, "left"),
        )
    if (
        not compare_counts(cleaned, state.current(), feed.values)
        .where("expected_rows != actual_rows")
        .isEmpty()
    ):
        raise ReconciliationFailed(
            f"The rows with ids are not those that were loaded as snapshot {source.head}"
        )
    target.commit(state.commits)

    with_id_counts = with_totals(
        state.current().select(*VERSION_KEY, id_field.name),
        [id_field.name],
        records=count("*"),
    )
    return with_id_counts.where(col(id_field.name).isNull() | (col("records") > 1))


def _rows_of_open_versions(state: StoreState) -> DataFrame:
    """Map each open version to its ``row_no`` in the last snapshot.

    Among unchanged rows, the k-th duplicate matches the k-th record with the same content hash.
    """
    versions = state.open_versions()
    opened = versions.where(f"valid_from = {state.head}").select(
        *VERSION_KEY, col("source_row").alias("row_no")
    )
    unchanged = (
        state.staged()
        .where(f"snapshot_id = {state.head}")
        .join(opened, "row_no", "left_anti")
    )
    ranked_rows = with_position(
        scratch.save(unchanged.select("content_hash", "row_no")),
        ["content_hash"],
        ["row_no"],
    )
    older_versions = versions.where(f"valid_from != {state.head}").select(
        "content_hash", *VERSION_KEY
    )
    matched = with_position(older_versions, ["content_hash"], ["record_id"]).join(
        ranked_rows, ["content_hash", "position"]
    )
    return opened.union(matched.select(*opened.columns))
