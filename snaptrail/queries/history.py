"""Current-state, point-in-time and change queries over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import (
    balances,
    identity,
    settling,
    statements,
    temporal,
    timeline,
)
from snaptrail.plans.maintenance import restore_history
from snaptrail.plans.publish import export_snapshot, publish_current
from snaptrail.queries.common import new_output, new_store, read_current, read_history
from snaptrail.sources import scratch
from snaptrail.sources.frames import read_table
from snaptrail.sources.snapshot_folder import SnapshotFolder

# Lookback queries use the Nth latest snapshot. With daily loads, the 8th latest is one week old.
LOOK_BACK = 8


def current_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current state, partitioned by business date."""
    return publish_current(
        read_current(spark, data_dir), "movement_date", new_output(spark)
    )


def export_snapshot_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current state as a snapshot in the source format and read it back as a load would."""
    history = read_history(spark, data_dir)
    snapshot_id = max(timeline.history_snapshot_ids(history), default=0)
    folder = SnapshotFolder(spark, scratch.new_scratch_path(spark, "export"))
    file_name = export_snapshot(
        temporal.current(history, MOVEMENTS), folder, snapshot_id
    )
    return folder.read({file_name: snapshot_id}).drop("snapshot_id")


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movements as of the ``LOOK_BACK`` snapshot."""
    history = read_history(spark, data_dir)
    return temporal.as_of(
        history, temporal.nth_latest_snapshot(history, LOOK_BACK), MOVEMENTS
    )


def rollback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the full history as of the ``LOOK_BACK`` snapshot into a new store."""
    history = read_history(spark, data_dir)
    store = new_store(spark)
    restore_history(history, temporal.nth_latest_snapshot(history, LOOK_BACK), store)
    return store.read().history()


def net_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement's net change since the ``LOOK_BACK`` snapshot, ignoring intermediate versions."""
    history = read_history(spark, data_dir)
    return temporal.net_changes(
        history, temporal.nth_latest_snapshot(history, LOOK_BACK), MOVEMENTS
    ).selectExpr(
        "record_id",
        "change",
        "old.version AS old_version",
        "new.version AS new_version",
        "old.content.amount AS old_amount",
        "new.content.amount AS new_amount",
    )


def record_version_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movement with its amounts and descriptions in version order, and its latest status."""
    history = read_history(spark, data_dir)
    return temporal.version_trails(
        history,
        MOVEMENTS,
        opened_at="valid_from",
        amounts="amount",
        descriptions="description",
    )


def statements_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each audit request, total the client's movements in the date range as of the requested snapshot."""
    return statements.build_statements(
        read_table(spark, data_dir, "statement_requests"), read_history(spark, data_dir)
    )


def restated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per business date and snapshot, flagging restatements."""
    return balances.daily_totals(read_history(spark, data_dir))


def amount_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each direction's total forward per snapshot, broken down by new, corrected and deleted movements."""
    return balances.roll_forward(read_history(spark, data_dir))


def suspected_key_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delete/insert pairs that are likely the same movement with one key column corrected."""
    return identity.find_key_corrections(read_history(spark, data_dir))


def reappearing_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new records that reinsert a previously deleted movement."""
    return identity.find_reinsertions(read_history(spark, data_dir))


def link_movement_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group record ids that are transitively linked by reinsertions and key corrections."""
    return identity.resolve_identities(read_history(spark, data_dir))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of movements first corrected or deleted at each age, to show when the data stabilizes."""
    return settling.revisions_by_age(read_history(spark, data_dir))
