import hashlib
import io
import re
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snaptrail.cli import main
from snaptrail.movements import MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.plans import landing
from snaptrail.queries import files as queries
from snaptrail.sources.drop_folders import read_drop_folders
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.landing_store import LandingStore
from snaptrail.sources.parquet_bytes import BATCH_ROWS, validate_files
from snaptrail.streaming.file_admission import FILE_TYPES
from tests import model
from tests.support import (
    FILE_SCHEMA,
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    write_snapshot_files,
    expected_history,
    inject_null_amount,
    movement,
    parquet_bytes,
)


def make_files_df(spark, folders):
    """Build a DataFrame of files from a ``{folder: {snapshot_id: bytes}}`` mapping."""
    files = [
        {
            "folder": folder,
            "file_name": MOVEMENTS.file_name(snapshot_id),
            "content": content,
        }
        for folder, contents in folders.items()
        for snapshot_id, content in contents.items()
    ]
    return create_literal_df(
        spark,
        FILE_TYPES,
        [file | {"file_id": file_id} for file_id, file in enumerate(files)],
    )


def override_file_schema(**types):
    """Return the file schema with the given columns retyped or added. A type of None drops the column."""
    return pa.schema(
        [
            item
            for item in (
                dict(zip(FILE_SCHEMA.names, FILE_SCHEMA.types)) | types
            ).items()
            if item[1]
        ]
    )


@pytest.fixture
def landing_store(spark, tmp_path):
    return LandingStore(spark, str(tmp_path / "store"))


def test_validate_files_returns_result_for_each_file(spark):
    valid_bytes = parquet_bytes(amounts(1, 2))
    compatible_schema = override_file_schema(
        fund=pa.dictionary(pa.int32(), pa.string()), date=pa.large_string()
    )
    incompatible_schema = override_file_schema(type=pa.binary(), amount=pa.float32())
    bytes_with_note = parquet_bytes(
        [movement(note="Remark")], override_file_schema(note=pa.string())
    )
    unreadable = ("UNREADABLE", None, None, None, None)
    # The corrupt files are synthetic test data.
    cases = {
        valid_bytes: ("OK", [], [], [], 2),
        parquet_bytes([]): ("OK", [], [], [], 0),
        parquet_bytes(amounts(1), compatible_schema): ("OK", [], [], [], 1),
        parquet_bytes(
            amounts(1), override_file_schema(b=pa.list_(pa.int8()), Z=pa.int8())
        ): ("OK", [], [], ["Z", "b"], 1),
        parquet_bytes(amounts(1), override_file_schema(fund=None, Fund=pa.string())): (
            "BAD_SCHEMA",
            ["fund"],
            [],
            ["Fund"],
            1,
        ),
        parquet_bytes([], incompatible_schema): (
            "BAD_SCHEMA",
            [],
            ["amount", "type"],
            [],
            0,
        ),
        bytes_with_note.replace(b"Remark", b"Re\xffark"): ("OK", [], [], ["note"], 1),
        b"": unreadable,
        valid_bytes[:-9]: unreadable,
        valid_bytes.replace(b"Abono", b"Ab\xffno"): unreadable,
        valid_bytes[:4] + b"\xff" * 60 + valid_bytes[64:]: unreadable,
    }
    results_df = validate_files(
        make_files_df(spark, {"feed": dict(enumerate(cases))}),
        ["file_id"],
        MOVEMENTS.source_types,
    )
    assert to_multiset(results_df) == to_multiset(
        (file_id, *expected) for file_id, expected in enumerate(cases.values())
    )


def test_raw_layer_preserves_source_rows_and_lists_rejected_files(spark, output):
    multi_batch_rows = amounts(*range(BATCH_ROWS + 5))
    edge_case_rows = [
        movement(amount=float("nan"), fund=" x "),
        movement(amount=1e300, date=None),
    ] * 2
    compatible_schema = override_file_schema(
        fund=pa.dictionary(pa.int32(), pa.string()),
        date=pa.large_string(),
        extra=pa.int8(),
    )
    files = {
        1: parquet_bytes(multi_batch_rows, row_group_size=5000),
        "01": parquet_bytes(edge_case_rows, compatible_schema),
        2: b"",
    }
    edition = landing.publish_raw_layer(
        make_files_df(spark, {"feed": files}), MOVEMENTS, output
    )
    assert to_multiset(edition.read("raw")) == to_multiset(
        (file_id, "feed", 1, row_no, *row.values())
        for file_id, rows in enumerate([multi_batch_rows, edge_case_rows])
        for row_no, row in enumerate(rows)
    )
    assert to_multiset(
        edition.read("refused").select("file_id", "status")
    ) == to_multiset([(2, "UNREADABLE")])


def test_history_is_tracked_per_folder_across_runs(spark, landing_store):
    feeds = {
        "north": generate_high_churn_snapshots(seed=1),
        "south": generate_high_churn_snapshots(seed=2, ids=(3, 7, 8)) | {5: []},
        "idle": {0: amounts(1)},
    }
    for max_id in (3, 9):
        folders = {
            folder: {
                snapshot_id: parquet_bytes(rows)
                for snapshot_id, rows in snapshots.items()
                if snapshot_id <= max_id
            }
            for folder, snapshots in feeds.items()
        }
        folders["idle"] |= {
            1: parquet_bytes(amounts(1e16)),
            2: parquet_bytes(amounts(2)),
        }
        report_df = landing.ingest_landing(make_files_df(spark, folders), landing_store)

    assert to_multiset(
        report_df.where("folder = 'idle'").select("snapshot_id", "status")
    ) == to_multiset([(0, "SKIPPED"), (1, "FAILED"), (2, "NOT_REACHED")])
    assert to_multiset(landing_store.history()) == to_multiset(
        (folder, *version)
        for folder, snapshots in feeds.items()
        for version in expected_history(snapshots)
    )
    row_counts = [
        (folder, snapshot_id, len(rows))
        for folder, snapshots in feeds.items()
        for snapshot_id, rows in snapshots.items()
    ]
    assert to_multiset(
        landing_store.summaries().select("folder", "snapshot_id", "row_count")
    ) == to_multiset(row_counts)
    assert (
        landing_store.raw().count()
        == landing_store.staged().count()
        == sum(count for *_, count in row_counts)
    )


def test_reconciliation_failure_does_not_affect_earlier_files_or_other_folders(
    spark, landing_store, monkeypatch
):
    inject_null_amount(monkeypatch, landing, 13)
    files = {
        snapshot_id: parquet_bytes(amounts(snapshot_id)) for snapshot_id in (12, 13, 14)
    }
    folders = {"a": files, "b": {1: parquet_bytes(amounts(1))}}
    report_df = landing.ingest_landing(make_files_df(spark, folders), landing_store)
    assert [row.status for row in report_df.orderBy("file_id").collect()] == [
        "LOADED",
        "FAILED",
        "NOT_REACHED",
        "LOADED",
    ]
    versions_df = landing_store.history().select("folder", "amount", "is_current")
    assert to_multiset(versions_df) == to_multiset([("a", 12, True), ("b", 1, True)])


def test_cli_ingests_drop_folder_tree(spark, landing_store, inbox):
    for folder, snapshots in {
        "a": {1: amounts(1), 2: amounts(2)},
        "a/old": {3: []},
        "b c": {1: amounts(3)},
    }.items():
        (inbox / folder).mkdir()
        write_snapshot_files(inbox / folder, snapshots)
    assert main(["ingest-feeds", str(inbox), landing_store.path], spark) == 0
    current_df = landing_store.open_versions().select(
        "folder", "record_id", "version", "amount"
    )
    assert to_multiset(current_df) == to_multiset([("a", 1, 2, 2), ("b c", 1, 1, 3)])


def test_zero_byte_file_or_multipart_snapshot_blocks_its_feed(
    spark, landing_store, inbox
):
    for folder in ("a", "b"):
        (inbox / folder).mkdir()
        write_snapshot_files(inbox / folder, {1: amounts(1), 3: amounts(3)})
    (inbox / "a" / MOVEMENTS.file_name(2)).touch()
    (parts_dir := inbox / "b" / MOVEMENTS.file_name(2)).mkdir()
    write_snapshot_files(parts_dir, {0: amounts(2)})
    report_df = landing.ingest_landing(
        read_drop_folders(spark, str(inbox)), landing_store
    )
    assert [row.status for row in report_df.orderBy("file_id").collect()] == [
        "LOADED",
        "FAILED",
        "NOT_REACHED",
    ] * 2

    landing.ingest_landing(read_drop_folders(spark, str(inbox)), landing_store)
    assert (
        landing_store.runs.latest().read("history").isEmpty()
        and landing_store.history().count() == 2
    )


def test_feeds_with_source_ids_are_rejected(spark, landing_store):
    with pytest.raises(ValueError, match="own ids"):
        landing.ingest_landing(
            make_files_df(spark, {}), replace(landing_store, feed=TAGGED_MOVEMENTS)
        )


def try_read_parquet(content):
    try:
        return pq.read_table(io.BytesIO(content))
    except (pa.ArrowException, OSError):
        return None


def is_loadable(table):
    if table is None or not set(FILE_SCHEMA) <= set(table.schema):
        return False
    return not any(
        1e16 <= abs(amount or 0) < float("inf")
        for amount in table["amount"].to_pylist()
    )


def simulate_sequential_load(files):
    """Yield the expected load result for each of a folder's snapshot files, processed in order."""
    loaded_contents = {}
    previous_rows = {}
    stopped = False
    for snapshot_id, _, file in sorted(files):
        table = try_read_parquet(file["content"])
        counts = [None] * 7
        if stopped:
            status = "NOT_REACHED"
        elif snapshot_id in loaded_contents:
            status = (
                "SKIPPED"
                if loaded_contents[snapshot_id] == file["content"]
                else "REJECTED_CHANGED"
            )
        elif not is_loadable(table):
            status = "FAILED"
        else:
            rows = dict(enumerate(map(model.clean, table.to_pylist())))
            status = "LOADED"
            counts = [
                len(rows),
                *model.count_outcomes(model.diff_snapshots(previous_rows, rows)),
            ]
            loaded_contents[snapshot_id], previous_rows = file["content"], rows
        stopped = status not in ("LOADED", "SKIPPED")
        yield file["file_id"], file["folder"], snapshot_id, status, *counts


def test_sample_folder_ingest_matches_sequential_load(spark, data_root):
    files_by_folder = defaultdict(list)
    for file in pq.read_table(f"{data_root}/sf0.01/landing_files.parquet").to_pylist():
        if name_match := re.fullmatch(
            r"movimientos_dia_T([0-9]*)\.parquet", file["file_name"]
        ):
            files_by_folder[file["folder"]].append(
                (int(name_match[1] or 0), file["file_name"], file)
            )
    expected = [
        result
        for files in files_by_folder.values()
        for result in simulate_sequential_load(files)
    ]
    assert to_multiset(
        queries.ingest_landing_folders(spark, f"{data_root}/sf0.01")
    ) == to_multiset(expected)


def test_sample_folder_ingest_extends_stored_history_across_two_runs(spark, data_root):
    def read_rows(name):
        return pq.read_table(f"{data_root}/sf0.01/{name}.parquet").to_pylist()

    loaded_hashes = defaultdict(dict)
    stored_versions = defaultdict(list)
    pending = defaultdict(dict)
    files = {}
    for entry in read_rows("load_ledger"):
        loaded_hashes[entry["folder"]][entry["snapshot_id"]] = entry["file_hash"]
    for version in read_rows("folder_history"):
        stored_versions[version["folder"]].append(version)
    for name in queries.LISTINGS:
        for file in read_rows(name):
            if name_match := re.fullmatch(
                r"movimientos_dia_T([0-9]*)\.parquet", file["file_name"]
            ):
                files[file["folder"], int(name_match[1] or 0), file["file_name"]] = (
                    file["content"]
                )
        blocked_folders = set()
        for (folder, snapshot_id, _), content in sorted(files.items()):
            digest = hashlib.sha256(content).hexdigest()
            if (
                folder in blocked_folders
                or loaded_hashes[folder].get(snapshot_id) == digest
            ):
                continue
            if snapshot_id <= max(loaded_hashes[folder], default=-1) or not is_loadable(
                try_read_parquet(content)
            ):
                blocked_folders.add(folder)
                continue
            loaded_hashes[folder][snapshot_id] = digest
            pending[folder][snapshot_id] = dict(
                enumerate(map(model.clean, try_read_parquet(content).to_pylist()))
            )
    folders = {*stored_versions, *pending}
    expected = [
        (folder, *row)
        for folder in folders
        for row in model.replay(pending[folder], stored_versions[folder])
    ]
    assert to_multiset(
        queries.ingest_landing_rerun(spark, f"{data_root}/sf0.01")
    ) == to_multiset(expected)


def test_audit_checks_sample_ledger_against_source_files(spark, data_root):
    files = pq.read_table(f"{data_root}/sf0.01/landing_files.parquet").to_pylist()
    contents = {(file["folder"], file["file_name"]): file["content"] for file in files}
    expected = []
    for entry in pq.read_table(f"{data_root}/sf0.01/load_ledger.parquet").to_pylist():
        content = contents.get((entry["folder"], entry["file_name"]))
        status, row_count = "MISSING", None
        if content is not None:
            status = (
                "INTACT"
                if hashlib.sha256(content).hexdigest() == entry["file_hash"]
                else "ALTERED"
            )
            row_count = getattr(try_read_parquet(content), "num_rows", None)
        counts_match = None if row_count is None else row_count == entry["row_count"]
        expected.append(
            (
                entry["folder"],
                entry["snapshot_id"],
                status,
                entry["row_count"],
                row_count,
                counts_match,
            )
        )
    assert to_multiset(
        queries.audit_loaded_files(spark, f"{data_root}/sf0.01")
    ) == to_multiset(expected)
