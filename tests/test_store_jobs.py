"""Tests for jobs that operate on a loaded store, mostly run through the CLI."""

import shutil
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import upper

from snaptrail.cli import main
from snaptrail.errors import CorruptStore, LoadError, LossyMigration
from snaptrail.feed import Field
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import history_checks, temporal
from snaptrail.operators.staging import clean
from snaptrail.plans import maintenance, report
from snaptrail.plans.load import import_history, merge_pending
from snaptrail.plans.profile import PROFILES
from snaptrail.queries.loads import WIDE_MOVEMENTS
from snaptrail.sources.publication import VersionedDataset
from snaptrail.sources.snapshot_folder import SnapshotFolder
from snaptrail.sources.store import Store
from tests.support import (
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    write_snapshot_files,
    expected_history,
    get_file_mtimes,
    parquet_bytes,
    make_raw_df,
)

SNAPSHOTS = {
    snapshot_id: rows + amounts(0.25)
    for snapshot_id, rows in generate_high_churn_snapshots(
        seed=7, ids=(1, 2, 4)
    ).items()
}


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Yield a folder containing the snapshot files and the store and reports built from them by the daily job."""
    folder = tmp_path_factory.mktemp("home")
    write_snapshot_files(folder, SNAPSHOTS)
    assert (
        main(
            ["daily", str(folder), str(folder / "store"), str(folder / "reports")],
            spark,
        )
        == 0
    )
    initial_mtimes = get_file_mtimes(folder)
    yield folder
    assert get_file_mtimes(folder) == initial_mtimes


@pytest.fixture
def loaded(spark, home):
    return Store(spark, str(home / "store"))


def test_daily_job_publishes_all_reports(spark, home):
    latest_version = VersionedDataset(spark, str(home / "reports")).latest()
    metrics_df = report.unpivot_reports(latest_version, report.INSIGHT_REPORTS)
    totals = dict(
        metrics_df.where("metric = 'movements'")
        .groupBy("section")
        .sum("value")
        .collect()
    )
    assert len(totals) == 4 and set(totals.values()) == {len(SNAPSHOTS[4])}
    assert to_multiset(
        metrics_df.where("section = 'snapshots_loaded'").select(
            "position", "label", "value"
        )
    ) == to_multiset(
        (position, str(snapshot_id), len(rows))
        for position, (snapshot_id, rows) in enumerate(SNAPSHOTS.items(), start=1)
    )
    assert latest_version.read("generated").first().through_snapshot_id == 4


def test_report_show_and_publish_current_commands_run_standalone(
    spark, loaded, output, capsys
):
    assert (
        main(["report", loaded.path, output.path], spark)
        == main(["show", output.path], spark)
        == 0
    )
    assert set(report.INSIGHT_REPORTS) <= set(capsys.readouterr().out.split())
    assert main(["publish-current", loaded.path, output.path], spark) == 0
    assert to_multiset(output.read("current")) == to_multiset(loaded.read().current())


def test_custom_reports_can_be_published(loaded, output):
    report.publish_reports(
        loaded,
        output,
        {"clients": lambda state: state.current().select("client_id").distinct()},
    )
    assert output.read("clients").count() == len(
        {row["id_cliente"] for row in SNAPSHOTS[4]}
    )


def test_loaded_history_passes_integrity_and_lineage_checks(loaded):
    state = loaded.read()
    assert history_checks.find_broken_chains(state.history()).isEmpty()
    assert (
        history_checks.compute_outcome_balance(state.history())
        .where("NOT balanced")
        .isEmpty()
    )
    lineage_df = clean(
        temporal.trace_lineage(state.history(), state.raw(), MOVEMENTS), MOVEMENTS
    )
    assert to_multiset(lineage_df) == to_multiset(
        state.history().select(*lineage_df.columns)
    )


def test_profiling_does_not_require_store(spark, home, output):
    assert main(["profile", str(home), output.path], spark) == 0
    assert all(output.latest().has(name) for name in PROFILES)
    assert output.read("preview").count() == 5 * len(SNAPSHOTS)
    assert (
        dict(output.read("columns").select("column_name", "data_type").collect())
        == MOVEMENTS.source_types
    )


def test_export_round_trips_current_state_and_refuses_to_overwrite(
    spark, loaded, inbox
):
    assert main(["export", loaded.path, str(inbox)], spark) == 0
    folder = SnapshotFolder(spark, str(inbox))
    exported_df = (
        clean(folder.read(folder.discover()), MOVEMENTS)
        .orderBy("row_no")
        .select(*MOVEMENTS.values)
    )
    assert (
        exported_df.collect()
        == loaded.read()
        .current()
        .orderBy("record_id")
        .select(*MOVEMENTS.values)
        .collect()
    )
    with pytest.raises(FileExistsError):
        main(["export", loaded.path, str(inbox)], spark)


def test_rebuild_reproduces_history_and_ledger(spark, loaded, store):
    assert main(["rebuild", loaded.path, store.path], spark) == 0
    assert to_multiset(store.read().history()) == expected_history(SNAPSHOTS)
    assert to_multiset(store.read().ledger().drop("processed_at")) == to_multiset(
        loaded.read().ledger().drop("processed_at")
    )


def test_late_snapshot_can_be_loaded_after_rollback(spark, loaded, store, inbox):
    snapshots_with_late = SNAPSHOTS | {3: amounts(1)}
    write_snapshot_files(inbox, snapshots_with_late)
    assert main(["ingest", str(inbox), loaded.path], spark) == 1
    assert main(["rollback", loaded.path, "2", store.path], spark) == 0
    assert main(["ingest", str(inbox), store.path], spark) == 0
    assert to_multiset(store.read().history()) == expected_history(snapshots_with_late)


def test_incremental_load_continues_after_schema_migration(spark, loaded, store):
    currency_field = Field("moneda", "string", "currency", "string", upper)
    feed = replace(WIDE_MOVEMENTS, fields=(*WIDE_MOVEMENTS.fields, currency_field))
    store = replace(store, feed=feed)
    maintenance.copy_store(
        loaded.read(), store, {"institution": "entity", "currency": "'EUR'"}
    )
    assert dict(store.read().history().dtypes) == feed.history_types
    assert to_multiset(store.read().history().drop("currency")) == expected_history(
        SNAPSHOTS
    )

    merge_pending(
        store,
        make_raw_df(
            spark,
            {5: [row | {"moneda": "eur"} for row in SNAPSHOTS[4] + amounts(1e17)]},
            feed,
        ),
    )
    summary = store.read().summaries().where("snapshot_id = 5").first()
    assert (summary.unchanged, summary.new, summary.deleted) == (
        len(SNAPSHOTS[4]),
        1,
        0,
    )
    assert maintenance.verify_store(store.read()).where("passed").count() == 4


def test_migration_rejects_lossy_casts_and_unmapped_columns(loaded, store):
    integer_amount_fields = tuple(
        replace(field, type="bigint") if field.name == "amount" else field
        for field in MOVEMENTS.fields
    )
    with pytest.raises(LossyMigration, match="amount"):
        maintenance.copy_store(
            loaded.read(),
            replace(store, feed=replace(MOVEMENTS, fields=integer_amount_fields)),
        )
    with pytest.raises(ValueError, match="institution"):
        maintenance.copy_store(loaded.read(), replace(store, feed=WIDE_MOVEMENTS))
    assert store.read().head is None


def test_imported_history_cannot_be_replaced_or_rebuilt(loaded, store):
    import_history(store, loaded.read().history())
    with pytest.raises(LoadError, match="already holds"):
        import_history(store, loaded.read().history())
    with pytest.raises(LoadError, match="raw rows"):
        maintenance.rebuild_store(
            store.read(), replace(store, path=f"{store.path}-rebuilt")
        )


def test_missing_files_fail_verification_and_block_downstream_jobs(
    spark, loaded, store, output
):
    assert main(["verify", loaded.path], spark) == 0
    shutil.copytree(loaded.path, store.path, ignore=shutil.ignore_patterns("part=open"))
    assert (
        main(["verify", store.path], spark)
        == main(["report", store.path, output.path], spark)
        == 1
    )
    with pytest.raises(CorruptStore, match="part=open has 0 files"):
        store.read().current()
    with pytest.raises(CorruptStore):
        merge_pending(store, make_raw_df(spark, {5: SNAPSHOTS[4]}))
    with pytest.raises(CorruptStore):
        maintenance.copy_store(store.read(), replace(store, path=f"{store.path}-copy"))


def test_verification_covers_raw_layer_and_stored_counts(loaded, store):
    def collect_failures(state):
        failed_df = maintenance.verify_store(state).where("NOT passed")
        return to_multiset(failed_df.select("snapshot_id", "raw_rows", "wrong_counts"))

    shutil.copytree(
        loaded.path,
        store.path,
        ignore=lambda folder, _: ["snapshot_id=2"] * ("/raw/" in folder),
    )
    assert collect_failures(store.read()) == to_multiset([(2, 0, 0)])
    *earlier_commits, last_commit = loaded.read().commits
    # Inject an incorrect count into the latest commit.
    corrupt_state = replace(
        loaded.read(),
        commits=(
            *earlier_commits,
            {**last_commit, "corrected": last_commit["corrected"] + 1},
        ),
    )
    assert collect_failures(corrupt_state) == to_multiset([(4, len(SNAPSHOTS[4]), 1)])


def test_profiling_handles_schema_drift_and_unreadable_snapshots(spark, inbox, output):
    drifted_schema = pa.schema(
        [("amount", pa.float32()), ("type", pa.string()), ("note", pa.int8())]
    )
    write_snapshot_files(inbox, {1: amounts(1)})
    (inbox / MOVEMENTS.file_name(2)).write_bytes(
        parquet_bytes(amounts(2.5, -1), drifted_schema)
    )
    (inbox / MOVEMENTS.file_name(3)).write_bytes(b"made-up junk")
    assert main(["profile", str(inbox), output.path], spark) == 0
    assert to_multiset(output.read("columns").where("snapshot_id > 1")) == to_multiset(
        [
            (2, 1, "amount", "float"),
            (2, 2, "type", "string"),
            (2, 3, "note", "tinyint"),
            (3, 1, None, "UNREADABLE"),
        ]
    )
    assert to_multiset(
        output.read("amounts").select("snapshot_id", "max_amount")
    ) == to_multiset([(1, 1.0), (2, 2.5)])
    assert to_multiset(
        output.read("date_formats").select("snapshot_id")
    ) == to_multiset([[1]])
    assert to_multiset(
        output.read("value_counts").where("snapshot_id = 2").select("column_name")
    ) == to_multiset([["type"]])
