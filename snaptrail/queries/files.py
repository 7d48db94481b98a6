"""Queries over the landing folders of multiple feeds and their load ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, to_json

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import admission, ledger_monitoring
from snaptrail.plans.landing import import_loads, ingest_landing, publish_raw_layer
from snaptrail.plans.profile import profile_files
from snaptrail.queries.common import new_output
from snaptrail.sources import scratch
from snaptrail.sources.frames import repartition_small_scan, read_table
from snaptrail.sources.landing_store import LandingStore
from snaptrail.sources.parquet_bytes import validate_files

LISTINGS = ("landing_files", "later_files")


def _read_files(
    spark: SparkSession, data_dir: str, listing: str = "landing_files"
) -> DataFrame:
    return read_table(spark, data_dir, listing).select(
        "file_id", "folder", "file_name", "content"
    )


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def discover_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's Parquet files and assign a load order to the snapshot files."""
    return admission.discover(_read_files(spark, data_dir).drop("content"), MOVEMENTS)


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, SHA-256 hash and the number of byte-identical files in its folder."""
    return admission.count_file_copies(_read_files(spark, data_dir))


def admit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from the ledger whether a run would load, skip or reject each snapshot file."""
    snapshots = admission.with_file_hash(
        admission.filter_snapshot_files(_read_files(spark, data_dir), MOVEMENTS)
    ).drop("content")
    return admission.assign_load_actions(
        snapshots, _read_ledger(spark, data_dir)
    ).select("file_id", "folder", "snapshot_id", "action")


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot file is readable and report differences from the expected schema."""
    snapshots = repartition_small_scan(
        admission.filter_snapshot_files(_read_files(spark, data_dir), MOVEMENTS),
        "file_id",
    )
    return validate_files(snapshots, ["file_id"], MOVEMENTS.source_types)


def load_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unmodified rows of all valid snapshot files, each with its position in the source file."""
    return publish_raw_layer(
        _read_files(spark, data_dir), MOVEMENTS, new_output(spark)
    ).read("raw")


def ingest_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each folder into its own history and return the outcome for each snapshot file."""
    return ingest_landing(
        _read_files(spark, data_dir),
        LandingStore(spark, scratch.new_scratch_path(spark, "landing-store")),
    )


def ingest_landing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the initial files on top of the existing loads, rerun with the later files, and return each folder's history."""
    store = LandingStore(spark, scratch.new_scratch_path(spark, "landing-store"))
    import_loads(
        store,
        _read_ledger(spark, data_dir),
        read_table(spark, data_dir, "folder_history"),
    )
    # The two listings assign file ids independently, so key files by folder and file name instead.
    initial_files, later_files = (
        _read_files(spark, data_dir, listing).withColumn(
            "file_id", to_json(array("folder", "file_name"))
        )
        for listing in LISTINGS
    )
    ingest_landing(initial_files, store)
    ingest_landing(
        initial_files.join(later_files, "file_id", "left_anti").unionByName(
            later_files
        ),
        store,
    )
    return store.history()


def profile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a profile of every snapshot file in both listings and return each file's column statistics."""
    initial_files, later_files = (
        _read_files(spark, data_dir, listing).withColumn("listing", lit(listing))
        for listing in LISTINGS
    )
    snapshots = repartition_small_scan(
        admission.filter_snapshot_files(initial_files.union(later_files), MOVEMENTS),
        "file_id",
    )
    return profile_files(snapshots, ["listing", "file_id"], new_output(spark)).read(
        "columns"
    )


def snapshots_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's load sequence, with the number of snapshot ids skipped before each load."""
    return ledger_monitoring.compute_load_sequence(_read_ledger(spark, data_dir))


def audit_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each loaded file still exists with the same content and row count."""
    return ledger_monitoring.audit_files(
        _read_ledger(spark, data_dir),
        repartition_small_scan(_read_files(spark, data_dir), "file_id"),
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose row count deviates by more than 25% from the median of the previous seven loads."""
    return ledger_monitoring.detect_volume_anomalies(_read_ledger(spark, data_dir))
