from collections import Counter
from itertools import pairwise

import pytest

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff
from snaptrail.operators.staging import stage
from tests import model
from tests.support import (
    amounts,
    to_multiset,
    generate_high_churn_snapshots,
    executed_plan,
    movement,
    make_raw_rows,
    make_raw_df,
    capture_job_metrics,
)

SCENARIOS = {
    "one of each": (
        [movement(), movement(product="B"), movement(product="C")],
        [movement(), movement(product="B", amount=250.0), movement(product="D")],
        {"UNCHANGED": 1, "CORRECTED": 1, "NEW": 1, "DELETED": 1},
    ),
    "two against two": (
        amounts(100, 200),
        amounts(150, 250),
        {"NEW_AMBIGUOUS": 2, "DELETED_AMBIGUOUS": 2},
    ),
    "one against two": (
        amounts(100),
        amounts(150, 250),
        {"NEW_AMBIGUOUS": 2, "DELETED_AMBIGUOUS": 1},
    ),
    "only leftovers count": (
        amounts(100, 200),
        amounts(100, 250),
        {"UNCHANGED": 1, "CORRECTED": 1},
    ),
    "copies do not multiply": (amounts(1, 1), amounts(1, 1), {"UNCHANGED": 2}),
    "fewer copies": (amounts(1, 1, 1), amounts(1), {"UNCHANGED": 1, "DELETED": 2}),
    "more copies": (amounts(1), amounts(1, 1), {"UNCHANGED": 1, "NEW": 1}),
    "new rows that share a key": ([], amounts(100, 200), {"NEW": 2}),
    "description": ([movement()], [movement(description=None)], {"CORRECTED": 1}),
    "key column": (
        [movement()],
        [movement(date="2024-03-06")],
        {"NEW": 1, "DELETED": 1},
    ),
    "respelling": (
        [movement()],
        [movement(type="IN", date="05/03/2024")],
        {"UNCHANGED": 1},
    ),
    "two unknown words": ([movement(type="x")], [movement(type="y")], {"UNCHANGED": 1}),
    "null in the key": (
        [movement(product=None)],
        [movement(product=None, amount=1.0)],
        {"CORRECTED": 1},
    ),
}


@pytest.fixture(scope="module")
def scenario_outcomes(spark):
    """Run all scenarios in a single diff, using a separate client id for each."""
    snapshots = {
        side: [
            row | {"id_cliente": name}
            for name, scenario in SCENARIOS.items()
            for row in scenario[side]
        ]
        for side in (0, 1)
    }
    comparable = diff.save_comparable(
        stage(make_raw_df(spark, snapshots), MOVEMENTS), keep=["client_id"]
    )
    return (
        diff.pair_rows(comparable, by=["client_id"]).where("snapshot_id = 1").collect()
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_outcomes(scenario_outcomes, name):
    assert (
        Counter(row.outcome for row in scenario_outcomes if row.client_id == name)
        == SCENARIOS[name][2]
    )


def test_rows_and_counts_match_brute_force(spark, either_path):
    snapshots = generate_high_churn_snapshots(seed=3, ids=range(0, 38, 2))
    cleaned = model.clean_snapshots(make_raw_rows(snapshots))
    expected = {
        new_id: model.diff_snapshots(cleaned.get(old_id, {}), cleaned[new_id])
        for old_id, new_id in pairwise([None, *cleaned])
    }
    raw_df = make_raw_df(spark, snapshots)

    assert to_multiset(diff.diff_snapshots(raw_df, MOVEMENTS)) == to_multiset(
        (snapshot_id, *result)
        for snapshot_id in expected
        for result in expected[snapshot_id]
    )
    assert to_multiset(diff.summarize_changes(raw_df, MOVEMENTS)) == to_multiset(
        (
            snapshot_id,
            len(cleaned[snapshot_id]),
            *model.count_outcomes(expected[snapshot_id]),
        )
        for snapshot_id in expected
    )


def test_diff_of_all_snapshots_uses_single_shuffle(spark, data_root):
    raw_df = spark.read.parquet(f"{data_root}/sf0.001/raw_movements.parquet")
    plan = executed_plan(diff.diff_snapshots(raw_df, MOVEMENTS))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_source_is_scanned_once_with_and_without_key_skew(spark, tmp_path, either_path):
    source_path = tmp_path / "source"
    make_raw_df(spark, generate_high_churn_snapshots(seed=3)).write.parquet(
        str(source_path)
    )
    with capture_job_metrics(spark) as metrics:
        diff.diff_snapshots(spark.read.parquet(str(source_path)), MOVEMENTS).collect()
    assert (
        len([plan for plan in metrics.plans if "commercial_name" in plan])
        == 1
        < len(metrics.plans)
    )
