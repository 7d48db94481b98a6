"""Jobs that build or update a history. Each returns its result as read back from the store."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snaptrail.feed import FINGERPRINT_TYPES
from snaptrail.functions.cleaning import overflows, to_money
from snaptrail.movements import IDENTIFIED_MOVEMENTS, MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.operators import temporal, timeline, versions
from snaptrail.plans.cut_over import attach_ids
from snaptrail.plans.load import LoadOptions, import_history, merge_pending
from snaptrail.plans.maintenance import copy_store, verify_store
from snaptrail.plans.publish import publish_staged
from snaptrail.plans.report import load_and_report
from snaptrail.queries.common import new_output, new_store, read_history, read_raw
from snaptrail.sources.frames import read_table

# The raw rows are already in a table, so the store does not need its own copy.
TABLE_LOAD_OPTIONS = LoadOptions(keep_raw=False)

WIDE_MONEY_TYPE = "decimal(24,2)"
FIELD_CHANGES = {
    "amount": {
        "type": WIDE_MONEY_TYPE,
        "clean": partial(to_money, type_=WIDE_MONEY_TYPE),
        "fails_on": partial(overflows, type_=WIDE_MONEY_TYPE),
    },
    "entity": {"name": "institution"},
}
# Evolved feed schema: widens amount, renames entity to institution and adds a null_client flag.
WIDE_MOVEMENTS = replace(
    MOVEMENTS,
    fields=tuple(
        replace(field, **FIELD_CHANGES.get(field.name, {}))
        for field in MOVEMENTS.fields
    ),
    flags={
        **MOVEMENTS.flags,
        "null_entity": "institution IS NULL",
        "null_client": "client_id IS NULL",
    },
)


def stage_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw row with typed, normalized values and quality flags."""
    return publish_staged(read_raw(spark, data_dir), MOVEMENTS, new_output(spark)).drop(
        *FINGERPRINT_TYPES
    )


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history in a new store using only the raw snapshots."""
    store = new_store(spark)
    merge_pending(store, read_raw(spark, data_dir), TABLE_LOAD_OPTIONS)
    return store.read().history()


def verify_stored_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshots, then verify each load using only the stored tables."""
    store = new_store(spark)
    merge_pending(store, read_raw(spark, data_dir))
    return verify_store(store.read())


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending snapshots into a copy of the existing history."""
    store = new_store(spark)
    import_history(store, read_history(spark, data_dir))
    merge_pending(store, read_raw(spark, data_dir), TABLE_LOAD_OPTIONS)
    return store.read().history()


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that each pending snapshot closes and opens in the existing history, with their fingerprints."""
    store = new_store(spark)
    import_history(store, read_history(spark, data_dir))
    merge_pending(store, read_raw(spark, data_dir), TABLE_LOAD_OPTIONS)
    return store.read().changes()


def daily_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending snapshots, republish the current-state reports and return a summary of each load."""
    store = new_store(spark)
    import_history(store, read_history(spark, data_dir))
    load_fn = partial(
        merge_pending, raw=read_raw(spark, data_dir), options=TABLE_LOAD_OPTIONS
    )
    return load_and_report(store, load_fn, new_output(spark))


def keyed_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history using the feed's own transaction id as the merge key instead of inferring matches."""
    store = new_store(spark, TAGGED_MOVEMENTS)
    merge_pending(
        store, read_table(spark, data_dir, "tagged_movements"), TABLE_LOAD_OPTIONS
    )
    return store.read().history()


def adopt_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history by inferring matches for the first two snapshots, then cutting over to transaction ids.

    Records with a null or duplicate id at cutover are published as ``doubtful_records``.
    """
    tagged = read_table(spark, data_dir, "tagged_movements")
    inferred_store = new_store(spark)
    keyed_store = new_store(spark, IDENTIFIED_MOVEMENTS)
    if initial_snapshot_ids := timeline.collect_snapshot_ids(tagged)[:2]:
        merge_pending(
            inferred_store,
            tagged.where(f"snapshot_id <= {initial_snapshot_ids[-1]}"),
            TABLE_LOAD_OPTIONS,
        )
        with new_output(spark).new_edition() as edition:
            edition.write(
                "doubtful_records",
                attach_ids(inferred_store.read(), tagged, keyed_store),
            )
        merge_pending(keyed_store, tagged, TABLE_LOAD_OPTIONS)
    return keyed_store.read().history()


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each version derived from the raw snapshots back to its source row."""
    raw = read_raw(spark, data_dir)
    return temporal.trace_lineage(
        versions.trace_raw_versions(raw, MOVEMENTS), raw, MOVEMENTS
    )


def migrate_store_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending snapshots, migrate the store to ``WIDE_MOVEMENTS`` without reloading, and return its history."""
    source_store = new_store(spark)
    target_store = new_store(spark, WIDE_MOVEMENTS)
    import_history(source_store, read_history(spark, data_dir))
    merge_pending(source_store, read_raw(spark, data_dir))
    copy_store(source_store.read(), target_store, derive={"institution": "entity"})
    return target_store.read().history()
