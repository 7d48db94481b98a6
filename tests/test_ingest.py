import hashlib
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lower, trim

from snaptrail.errors import LoadError, SchemaMismatch, SnapshotRejected
from snaptrail.feed import Feed, Field
from snaptrail.functions.cleaning import to_money
from snaptrail.movements import MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.plans.ingest import ingest
from snaptrail.plans.load import LoadOptions
from snaptrail.sources import part_files
from snaptrail.sources.snapshot_folder import SnapshotFolder
from snaptrail.sources.store import Store
from tests.support import (
    FILE_SCHEMA,
    amounts,
    to_multiset,
    write_snapshot_files,
    expected_history,
    get_file_mtimes,
    movement,
    parquet_bytes,
    make_raw_df,
    capture_job_metrics,
)

TWO_DAYS = {
    2: [
        movement(type="OUT", fund="  renta  fija ", date="16/02/2024"),
        movement(product="B"),
        movement(product="C"),
    ],
    10: [
        movement(product="D", amount=-50.0),
        movement(product="B", amount=None),
        movement(type="salida", fund="Renta Fija", date="2024-02-16"),
    ],
}
SCHEMA_WITHOUT_FUND = FILE_SCHEMA.remove(FILE_SCHEMA.get_field_index("fund"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A shared store preloaded with ``TWO_DAYS``. Tests must not modify it."""
    folder = tmp_path_factory.mktemp("two-days")
    write_snapshot_files(folder, TWO_DAYS)
    store = Store(spark, str(folder / "store"))
    assert statuses(ingest(str(folder), store)) == [(2, "LOADED"), (10, "LOADED")]
    mtimes_before = get_file_mtimes(Path(store.path))
    yield store
    assert get_file_mtimes(Path(store.path)) == mtimes_before


def statuses(results):
    return [(result.snapshot_id, result.status) for result in results]


def test_ingest_writes_all_layers(spark, loaded):
    state = loaded.read()
    assert to_multiset(state.raw()) == to_multiset(make_raw_df(spark, TWO_DAYS))
    flagged_df = state.staged().where("flag_negative_amount OR flag_null_amount")
    assert to_multiset(flagged_df.select("amount")) == to_multiset([[-50], [None]])
    assert to_multiset(state.history().drop(*MOVEMENTS.values)) == to_multiset(
        [
            (1, 1, 2, 0, "NEW", None, None, True),
            (2, 1, 2, 1, "NEW", 10, "CORRECTED", False),
            (2, 2, 10, 1, "CORRECTED", None, None, True),
            (3, 1, 2, 2, "NEW", 10, "DELETED", False),
            (4, 1, 10, 0, "NEW", None, None, True),
        ]
    )
    record = (
        state.current()
        .where("record_id = 1")
        .select("movement_date", "direction", "fund", "amount")
        .first()
    )
    assert record == (date(2024, 2, 16), "SALIDA", "Renta Fija", Decimal("100.00"))
    assert to_multiset(state.summaries()) == to_multiset(
        [(2, 3, 0, 0, 3, 0, 0, 0, 3, 3), (10, 3, 1, 1, 1, 1, 0, 0, 5, 4)]
    )
    assert to_multiset(state.ledger().drop("processed_at")) == to_multiset(
        (
            snapshot_id,
            MOVEMENTS.file_name(snapshot_id),
            hashlib.sha256(parquet_bytes(rows)).hexdigest(),
            3,
        )
        for snapshot_id, rows in TWO_DAYS.items()
    )


def test_store_supports_time_travel_through_sql_views(spark, loaded):
    earlier_state = loaded.read().through(9)
    earlier_state.create_views("earlier")
    assert to_multiset(spark.sql("SELECT * FROM earlier_history")) == expected_history(
        {2: TWO_DAYS[2]}
    )
    assert (
        spark.table("earlier_raw").count()
        == spark.table("earlier_current").count()
        == 3
    )


def test_rerun_skips_loaded_snapshots(loaded, inbox):
    write_snapshot_files(inbox, TWO_DAYS)
    assert statuses(ingest(str(inbox), loaded)) == [(2, "SKIPPED"), (10, "SKIPPED")]


def test_changed_file_aborts_run(loaded, inbox):
    write_snapshot_files(inbox, TWO_DAYS | {10: TWO_DAYS[10][:-1], 11: amounts(1)})
    with pytest.raises(SnapshotRejected, match="Snapshot 10") as exc_info:
        ingest(str(inbox), loaded)
    assert statuses(exc_info.value.results) == [
        (2, "SKIPPED"),
        (10, "REJECTED_CHANGED"),
        (11, "NOT_REACHED"),
    ]


def test_recheck_limits_verification_to_latest_files(loaded, inbox):
    write_snapshot_files(inbox, TWO_DAYS | {2: []})
    assert statuses(ingest(str(inbox), loaded, recheck=1)) == [
        (2, "SKIPPED"),
        (10, "SKIPPED"),
    ]
    assert statuses(ingest(str(inbox), loaded, recheck=0)) == [
        (2, "SKIPPED"),
        (10, "SKIPPED"),
    ]
    with pytest.raises(SnapshotRejected, match="Snapshot 2"):
        ingest(str(inbox), loaded, recheck=2)


def test_reading_store_with_different_feed_raises_schema_mismatch(loaded):
    with pytest.raises(SchemaMismatch, match="record_id"):
        replace(loaded, feed=TAGGED_MOVEMENTS).read()


def test_late_arriving_snapshot_aborts_run(loaded, inbox):
    write_snapshot_files(inbox, TWO_DAYS | {5: amounts(1)})
    with pytest.raises(SnapshotRejected, match="Snapshot 5 .* snapshot 10") as exc_info:
        ingest(str(inbox), loaded)
    assert statuses(exc_info.value.results) == [
        (2, "SKIPPED"),
        (5, "REJECTED_LATE"),
        (10, "NOT_REACHED"),
    ]


def test_folder_without_snapshots_warns_and_yields_empty_tables(store, inbox, caplog):
    (inbox / "other.parquet").write_bytes(parquet_bytes(amounts(1)))
    assert ingest(str(inbox), store) == []
    assert (
        "Ignoring other.parquet" in caplog.text and "No snapshot files" in caplog.text
    )
    state = store.read()
    assert dict(state.history().dtypes) == MOVEMENTS.history_types
    assert all(
        table().isEmpty()
        for table in (
            state.raw,
            state.staged,
            state.current,
            state.ledger,
            state.summaries,
        )
    )


@pytest.mark.parametrize("batch_size", [1, 4])
def test_empty_snapshot_deletes_all_records_and_duplicate_file_is_skipped(
    store, inbox, batch_size
):
    write_snapshot_files(
        inbox, {"": amounts(1), "0": amounts(1), 1: [], 2: [], 3: amounts(1)}
    )
    results = ingest(str(inbox), store, LoadOptions(batch_size))
    assert [result.status for result in results] == [
        "LOADED",
        "SKIPPED",
        "LOADED",
        "LOADED",
        "LOADED",
    ]
    assert to_multiset(store.read().history()) == expected_history(
        {0: amounts(1), 1: [], 3: amounts(1)}
    )
    assert to_multiset(
        store.read().summaries().select("row_count", "deleted")
    ) == to_multiset([(1, 0), (0, 1), (0, 0), (1, 0)])


def test_interrupted_load_is_not_visible_and_consumes_no_record_ids(store, inbox):
    def interrupt_second_snapshot(snapshot_id):
        if snapshot_id == 10:
            raise KeyboardInterrupt

    write_snapshot_files(inbox, TWO_DAYS)
    with pytest.raises(KeyboardInterrupt):
        ingest(str(inbox), store, LoadOptions(before_commit=interrupt_second_snapshot))
    interrupted_state = store.read()
    assert to_multiset(interrupted_state.history()) == expected_history(
        {2: TWO_DAYS[2]}
    )
    assert interrupted_state.raw().count() == interrupted_state.staged().count() == 3

    assert statuses(ingest(str(inbox), store)) == [(2, "SKIPPED"), (10, "LOADED")]
    assert to_multiset(store.read().history()) == expected_history(TWO_DAYS)
    assert store.read().raw().count() == 6


def test_only_snapshots_before_failure_are_committed(store, inbox):
    write_snapshot_files(
        inbox, {1: amounts(1), 2: amounts(2), 3: amounts(1e16), 4: amounts(4)}
    )
    with pytest.raises(LoadError, match="(?s)Snapshot 3 failed.*does not fit"):
        ingest(str(inbox), store)
    assert to_multiset(store.read().history()) == expected_history(
        {1: amounts(1), 2: amounts(2)}
    )
    assert store.read().raw().count() == 2


def test_ingest_supports_custom_feed_definition(store, inbox):
    parcels_feed = Feed(
        file_prefix="parcels-",
        fields=(
            Field("block", "string", "block", "string", trim),
            Field("reason", "string", "reason", "string", lower),
            Field(
                "weight",
                "double",
                "weight",
                "decimal(18,2)",
                to_money,
                correctable=True,
            ),
        ),
        flags={},
    )
    schema = pa.schema(
        [("block", pa.string()), ("reason", pa.string()), ("weight", pa.float64())]
    )
    for snapshot_id, reason in ((1, "Gift"), (2, "GIFT")):
        rows = [{"block": " a", "reason": reason, "weight": float(snapshot_id)}]
        (inbox / parcels_feed.file_name(snapshot_id)).write_bytes(
            parquet_bytes(rows, schema)
        )
    store = replace(store, feed=parcels_feed)
    ingest(str(inbox), store)
    assert to_multiset(store.read().current()) == to_multiset([(1, 2, "a", "gift", 2)])


def write_parts(inbox, parts):
    folder = inbox / MOVEMENTS.file_name(1)
    folder.mkdir()
    for name, content in parts.items():
        (folder / name).write_bytes(content)
    return {folder.name: 1}


def test_part_files_are_read_in_name_order_and_extra_columns_are_ignored(
    spark, inbox, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    extended_schema = pa.schema([("note", pa.string()), *reversed(FILE_SCHEMA)])
    parts = {
        "b!.parquet": parquet_bytes(
            amounts(*range(3, 20)), extended_schema, row_group_size=2
        ),
        "b c.parquet": parquet_bytes(amounts(0, 1, 2)),
        "a.parquet": parquet_bytes([]),
        "_SUCCESS": b"",
    }
    raw_df = SnapshotFolder(spark, str(inbox)).read(write_parts(inbox, parts))
    assert to_multiset(raw_df) == to_multiset(
        make_raw_df(spark, {1: amounts(*range(20))})
    )


@pytest.mark.parametrize(
    "parts",
    [
        [parquet_bytes(amounts(1), SCHEMA_WITHOUT_FUND)],
        [parquet_bytes([], SCHEMA_WITHOUT_FUND)],
        [parquet_bytes(amounts(1)), parquet_bytes(amounts(2), SCHEMA_WITHOUT_FUND)],
    ],
    ids=["whole snapshot", "snapshot without rows", "one part"],
)
def test_missing_column_raises_instead_of_reading_nulls(spark, inbox, parts):
    write_snapshot_files(inbox, {0: amounts(1)})
    ids_by_name = {MOVEMENTS.file_name(0): 0} | write_parts(
        inbox, {f"{n}.parquet": part for n, part in enumerate(parts)}
    )
    with pytest.raises(SchemaMismatch, match="fund is missing"):
        SnapshotFolder(spark, str(inbox)).read(ids_by_name)


def test_partially_written_snapshot_is_rejected(spark, inbox):
    ids_by_name = write_parts(inbox, {"a.parquet": parquet_bytes(amounts(1))})
    (inbox / MOVEMENTS.file_name(1) / "_temporary").mkdir()
    with pytest.raises(LoadError, match="still being written"):
        SnapshotFolder(spark, str(inbox)).read(ids_by_name)


def test_zero_byte_part_file_fails_snapshot(spark, inbox):
    ids_by_name = write_parts(
        inbox, {"a.parquet": parquet_bytes(amounts(1)), "b.parquet": b""}
    )
    with pytest.raises(SchemaMismatch, match="b.parquet: not a Parquet file"):
        SnapshotFolder(spark, str(inbox)).read(ids_by_name)


def test_job_count_does_not_grow_with_part_file_count(spark, tmp_path):
    def count_jobs(num_parts):
        (folder := tmp_path / str(num_parts)).mkdir()
        ids_by_name = write_parts(
            folder,
            {
                f"{n:03}.parquet": parquet_bytes([movement(fund=None)])
                for n in range(num_parts)
            },
        )
        with capture_job_metrics(spark) as metrics:
            assert (
                len(SnapshotFolder(spark, str(folder)).read(ids_by_name).collect())
                == num_parts
            )
        return metrics.jobs

    assert count_jobs(2) == count_jobs(200)


def test_file_hash_covers_all_blocks(store, inbox, monkeypatch):
    monkeypatch.setattr(part_files, "BLOCK_BYTES", 100)
    schema_with_note = pa.schema([*FILE_SCHEMA, ("note", pa.string())])
    original_bytes, edited_bytes = (
        parquet_bytes([movement(note=note)], schema_with_note) for note in "ab"
    )
    (file := inbox / MOVEMENTS.file_name(1)).write_bytes(original_bytes)
    ingest(str(inbox), store)
    assert (
        store.read().ledger().first().file_hash
        == hashlib.sha256(original_bytes).hexdigest()
    )
    # The truncated files are synthetic test data.
    for content in (edited_bytes, original_bytes[:-9], b""):
        file.write_bytes(content)
        with pytest.raises(SnapshotRejected, match="other content"):
            ingest(str(inbox), store)


def test_unchanged_snapshot_writes_no_history_and_has_bounded_read_amplification(
    spark, store, inbox
):
    rows = amounts(*range(500))
    write_snapshot_files(inbox, {1: rows})
    ingest(str(inbox), store)
    history_path = Path(store.path, "history")
    files_before = set(history_path.rglob("*.parquet"))
    write_snapshot_files(inbox, {2: rows[::-1]})
    with capture_job_metrics(spark) as metrics:
        ingest(str(inbox), store)
    assert (
        set(history_path.rglob("*.parquet")) == files_before
        and store.read().changes(2).isEmpty()
    )
    assert store.read().head == 2 and metrics.rows_read < 7.5 * len(rows)
