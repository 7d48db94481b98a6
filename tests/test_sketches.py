from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from snaptrail.operators.sketches import snapshot_overlap
from snaptrail.queries import estimates
from snaptrail.queries.common import read_raw
from tests import model


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, odd_tables):
    return odd_tables if request.param == "odd" else f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def snapshots(spark, folder):
    cleaned = model.clean_snapshots(read_raw(spark, folder).collect())
    return {snapshot_id: list(rows.values()) for snapshot_id, rows in cleaned.items()}


def test_approx_distinct_counts_are_within_five_percent(spark, folder, snapshots):
    extractors = {
        "client": lambda row: row[0],
        "key": lambda row: row[:5] + row[7:],
        "content": lambda row: row,
    }
    results = estimates.approx_distinct_counts(spark, folder).collect()
    assert len(results) == len(extractors) * len(snapshots)
    for result in results:
        assert result.row_count == len(snapshots[result.snapshot_id])
        cumulative_rows = [
            row
            for snapshot_id, rows in snapshots.items()
            if snapshot_id <= result.snapshot_id
            for row in rows
        ]
        for estimate, rows in (
            (result.in_snapshot, snapshots[result.snapshot_id]),
            (result.so_far, cumulative_rows),
        ):
            assert estimate == pytest.approx(
                len(set(map(extractors[result.subject], rows)) - {None}),
                rel=0.05,
                abs=2,
            )


def test_approx_quantiles_are_input_amounts_within_rank_tolerance(
    spark, folder, snapshots
):
    groups = defaultdict(list)
    for snapshot_id, rows in snapshots.items():
        for row in rows:
            if row[5] is not None:
                groups[snapshot_id, row[2]].append(row[5])
    results = estimates.approx_amount_quantiles(spark, folder).collect()
    assert len(results) == len(groups)
    for result in results:
        values = sorted(groups[result.snapshot_id, result.product])
        assert result.amounts == len(values)
        for name, probability in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(values, result[name]) + 1,
                bisect_right(values, result[name]) + 1,
            )
            assert any(
                abs(rank - probability * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_clients_and_exclude_rare_ones(
    spark, folder, snapshots
):
    results = estimates.approx_heavy_clients(spark, folder).collect()
    for snapshot_id, rows in snapshots.items():
        client_counts = Counter(row[0] for row in rows if row[0] is not None)
        heavy_hitters = {
            result.client_id: result
            for result in results
            if result.snapshot_id == snapshot_id
        }
        assert {
            client
            for client, count in client_counts.items()
            if count >= 0.01 * len(rows)
        } <= heavy_hitters.keys()
        for client, result in heavy_hitters.items():
            assert result.snapshot_rows == len(rows) and client_counts[
                client
            ] >= 0.005 * len(rows)
            assert abs(result.estimated_rows - client_counts[client]) <= 0.005 * len(
                rows
            )


def test_overlap_approximates_jaccard_similarity_for_all_snapshot_pairs(
    spark, folder, snapshots
):
    row_sets = {snapshot_id: set(rows) for snapshot_id, rows in snapshots.items()}
    expected = {
        (a, b): len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        for a, b in combinations(row_sets, 2)
    }
    actual = {
        (a, b): overlap
        for a, b, overlap in estimates.approx_snapshot_overlap(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, abs=0.05)


def test_overlap_is_exact_for_equal_row_sets_exceeding_sketch_size(spark):
    base_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "1L AS snapshot_id", "id"
    )
    same_ids_df = spark.range(0, 200_000, numPartitions=7).selectExpr(
        "2L", "(id * 7) % 100000"
    )
    shifted_df = spark.range(50_000, 150_000).selectExpr("3L", "id")
    actual = {
        (a, b): overlap
        for a, b, overlap in snapshot_overlap(
            base_df.union(same_ids_df).union(shifted_df), ["id"]
        ).collect()
    }
    assert actual[1, 2] == 1 and actual[1, 3] == pytest.approx(1 / 3, abs=0.05)
