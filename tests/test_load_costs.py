from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snaptrail.errors import ReconciliationFailed
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import checks, load_audit
from snaptrail.operators.skew import (
    GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    has_skewed_groups,
)
from snaptrail.operators.staging import stage, with_fingerprints
from snaptrail.plans import load
from snaptrail.sources.frames import create_literal_df
from snaptrail.streaming.ingest import IngestStream
from tests.support import (
    amounts,
    to_multiset,
    executed_plan,
    inject_null_amount,
    movement,
    make_raw_df,
    capture_job_metrics,
)


def test_duplicate_row_numbers_are_counted_without_shuffling_every_row(spark):
    row_numbers_df = (
        spark.range(1600).union(spark.range(15, 17)).union(spark.range(16, 17))
    )
    staged_df = row_numbers_df.selectExpr("7L AS snapshot_id", "id AS row_no")
    written_df = create_literal_df(spark, MOVEMENTS.history_types | {"part": "string"})
    reconciliation_df = create_literal_df(
        spark, dict.fromkeys(["snapshot_id", "missing", "surplus"], "bigint")
    )
    audit_df = load_audit.audit_load(
        load_audit.count_received(staged_df),
        staged_df,
        written_df,
        reconciliation_df,
        MOVEMENTS,
    )
    with capture_job_metrics(spark) as metrics:
        assert to_multiset(
            audit_df.select("staged_rows", "repeated_rows")
        ) == to_multiset([(1603, 5)])
    assert metrics.rows_shuffled < 200


def test_store_writes_partitions_without_sorting(spark, store):
    raw_df = make_raw_df(
        spark, {snapshot_id: amounts(1, 2) for snapshot_id in range(5)}
    )
    with capture_job_metrics(spark) as metrics:
        written_df = store.write_rows("raw", "load", raw_df)
    assert metrics.plans and not any("Sort" in plan for plan in metrics.plans)
    assert to_multiset(written_df) == to_multiset(raw_df)


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, store):
    raw_df = make_raw_df(
        spark, {snapshot_id: amounts(1, 2) for snapshot_id in range(40)}
    )
    assert to_multiset(
        store.write_rows("raw", "load", raw_df.union(raw_df).coalesce(1))
    ) == to_multiset(raw_df.union(raw_df))


def test_stream_buffers_micro_batch_without_sorting(spark, store, tmp_path):
    stream = IngestStream(store, str(tmp_path / "stream"))
    with capture_job_metrics(spark) as metrics:
        stream.apply(make_raw_df(spark, {1: amounts(1, 2)}), 0)
    assert metrics.plans and not any("Sort" in plan for plan in metrics.plans)
    stream.finish()
    assert store.read().history().count() == 2


def test_reconciliation_concatenates_string_columns_without_collisions(spark):
    # The control characters are synthetic test data that mimic the delimiters between concatenated strings.
    strings = [
        None,
        "",
        "a",
        ",",
        "-",
        "\x01",
        "\x01\x01",
        "\x01,",
        "\x01-",
        "a\x01,",
        "\x01,a",
    ]
    pairs = [
        {"left": left, "right": right} for left, right in product(strings, strings)
    ]
    column_types = {
        "left": "string",
        "right": "string",
        "snapshot_id": "bigint",
        "side": "int",
    }
    # Any two pairs are on opposite sides in at least one snapshot, where a collision would make them cancel out.
    snapshot_ids = list(range(len(pairs).bit_length()))
    rows = [
        pair | {"snapshot_id": bit, "side": i >> bit & 1}
        for bit in snapshot_ids
        for i, pair in enumerate(pairs)
    ]
    pairs_df = create_literal_df(spark, column_types, rows)
    validity_exprs = [
        "snapshot_id AS valid_from",
        "snapshot_id + 1 AS valid_to",
        "false AS is_current",
    ]
    versions_df = pairs_df.where("side = 1").selectExpr("*", *validity_exprs)
    reconciliation_df = checks.reconcile_snapshots(
        pairs_df.where("side = 0"), versions_df, snapshot_ids, ["left", "right"]
    )
    assert "hashpartitioning(left" not in executed_plan(reconciliation_df)
    version_counts = {
        bit: sum(i >> bit & 1 for i in range(len(pairs))) for bit in snapshot_ids
    }
    assert to_multiset(reconciliation_df) == to_multiset(
        (bit, len(pairs) - count, count) for bit, count in version_counts.items()
    )


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, store):
    raw_df = make_raw_df(
        spark, {1: [movement(id_cliente=f"client-{i % 3000:06}") for i in range(15000)]}
    )
    assert to_multiset(
        store.write_rows("raw", "load", raw_df.coalesce(1))
    ) == to_multiset(raw_df)
    (file,) = Path(store.path).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert has_dictionary["product"] and not has_dictionary["id_cliente"]


@pytest.mark.parametrize("copies, shuffled_at_once", [(2, True), (60, False)])
def test_large_load_uses_map_side_aggregation_only_with_many_duplicates(
    spark, store, configure, monkeypatch, copies, shuffled_at_once
):
    def reconcile_and_record_shuffles(*args):
        result_df = original_reconcile(*args)
        shuffles.extend(
            line
            for line in executed_plan(result_df).splitlines()
            if "Exchange" in line and "_texts" in line
        )
        return result_df

    configure({TASK_ROWS_SETTING: "20", GROUP_ROWS_SETTING: "50"})
    original_reconcile = checks.reconcile_snapshots
    shuffles = []
    monkeypatch.setattr(checks, "reconcile_snapshots", reconcile_and_record_shuffles)
    inject_null_amount(monkeypatch, load, 13)
    rows = [movement(id_cliente=f"C-{i}") for i in range(30)] + amounts(13) * copies
    with pytest.raises(
        ReconciliationFailed, match=f"'missing': {copies}, 'surplus': {copies}}}"
    ):
        load.merge_pending(store, make_raw_df(spark, {1: rows}))
    assert ["REPARTITION_BY_COL" in shuffle for shuffle in shuffles] == [
        shuffled_at_once
    ]


def test_skewed_groups_are_detected_without_shuffling_every_row(spark):
    df = spark.range(1_000_000).selectExpr("id", "greatest(id, 300000) AS pooled")
    with capture_job_metrics(spark) as metrics:
        assert has_skewed_groups(df, ["pooled"]) and not has_skewed_groups(df, ["id"])
    assert metrics.rows_shuffled < 25_000


def test_fingerprints_are_stored_with_versions_and_computed_for_staged_rows(
    spark, store
):
    def get_stored_hash_columns(table):
        files = Path(store.path, table).rglob("*.parquet")
        return {
            name
            for file in files
            for name in pq.read_schema(file).names
            if name.endswith("_hash")
        }

    raw_df = make_raw_df(
        spark,
        {1: amounts(1, 2), 2: [*amounts(1, 3), movement(id_cliente=None, amount=None)]},
    )
    load.merge_pending(store, raw_df)
    state = store.read()
    assert not get_stored_hash_columns("staged") and get_stored_hash_columns(
        "history"
    ) == {"key_hash", "content_hash"}
    assert to_multiset(state.staged()) == to_multiset(
        stage(raw_df, MOVEMENTS).select(*MOVEMENTS.staged_types)
    )
    assert to_multiset(state.open_versions()) == to_multiset(
        with_fingerprints(state.open_versions(), MOVEMENTS)
    )
