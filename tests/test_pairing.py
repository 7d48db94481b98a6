import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, raise_error

from snaptrail.functions.closest_pairs import Entry, pair_entries
from snaptrail.operators import pairing
from snaptrail.operators.pairing import pair_by_amount
from snaptrail.queries.changes import resolve_ambiguous_pairs
from snaptrail.queries.common import read_raw
from snaptrail.sources.frames import create_literal_df
from tests import model
from tests.support import to_multiset, capture_job_metrics

CENTS = st.lists(st.integers(-6, 6), max_size=12)


@settings(max_examples=500, deadline=None, database=None)
@given(CENTS, CENTS, st.sets(st.integers(-6, 6), max_size=2))
def test_pair_entries_returns_greedy_pairs_or_subset_when_pinned(
    old_cents, new_cents, pinned_cents
):
    entries = [
        Entry(cents, row_no, is_old, cents in pinned_cents)
        for is_old, side in ((True, old_cents), (False, new_cents))
        for row_no, cents in enumerate(side)
    ]
    actual = set(pair_entries(entries))
    expected = set(model.greedy_pairs(enumerate(old_cents), enumerate(new_cents)))
    assert actual <= expected if pinned_cents else actual == expected


def test_pair_by_amount_returns_greedy_pairs_for_varied_distributions(
    spark, either_path
):
    rng = random.Random(4)
    groups = {
        "scattered": [[rng.randrange(150) for _ in range(size)] for size in (40, 36)],
        "two tall piles": [[50] * 45, [55] * 40],
        "far apart": [range(40), range(1000, 1030)],
        "chain of ties": [range(0, 30, 2), range(1, 30, 2)],
        "tied tall piles": [[5] * 8, [4, 6] * 6],
        "chain of tall piles": [[0, 4, 8] * 5, [2, 6, 10] * 5],
        "few against many": [[3, 70], range(0, 120, 2)],
        "one side only": [range(30), []],
        "extremes": [[1 - 10**18], [10**18 - 1]],
    }
    assert to_multiset(
        pair_by_amount(make_pairing_input_df(spark, groups), ["name"])
    ) == expected_greedy_pairs(groups)


def make_pairing_input_df(spark, groups):
    rows = [
        {
            "name": name,
            "is_old": is_old,
            "row_no": row_no,
            "amount": Decimal(cents) / 100,
        }
        for name, sides in groups.items()
        for is_old, side in zip((True, False), sides)
        for row_no, cents in enumerate(side)
    ]
    column_types = {
        "name": "string",
        "is_old": "boolean",
        "row_no": "bigint",
        "amount": "decimal(18,2)",
    }
    return create_literal_df(spark, column_types, rows)


def expected_greedy_pairs(groups):
    return to_multiset(
        (name, old_row_no, new_row_no, Decimal(gap) / 100)
        for name, (old_cents, new_cents) in groups.items()
        for old_row_no, new_row_no, gap in model.greedy_pairs(
            enumerate(old_cents), enumerate(new_cents)
        )
    )


def test_single_row_side_is_paired_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(
        pairing,
        "closest_pairs",
        lambda _: raise_error("Python").cast("array<array<bigint>>"),
    )
    groups = {
        "lone old": [[5], [9, 7, 3]],
        "lone new": [[1, 8, 8], [6]],
        "one each": [[1], [2]],
    }
    assert to_multiset(
        pair_by_amount(make_pairing_input_df(spark, groups), ["name"])
    ) == expected_greedy_pairs(groups)


def test_job_count_does_not_scale_with_tie_chain_length(spark, crowded):
    def count_jobs(chain_length):
        groups = {"ties": [range(0, chain_length, 2), range(1, chain_length, 2)]}
        with capture_job_metrics(spark) as metrics:
            assert to_multiset(
                pair_by_amount(make_pairing_input_df(spark, groups), ["name"])
            ) == expected_greedy_pairs(groups)
        return metrics.jobs

    assert count_jobs(1000) < 1.2 * count_jobs(100)


@pytest.mark.parametrize("sign", [1, -1])
def test_chain_pairing_returns_subset_of_greedy_pairs(spark, sign):
    rng, groups = random.Random(sign), {}
    for name in map(str, range(1500)):
        gaps = sorted(
            rng.choices([1, 1, 2, 3, 5, 20], k=12),
            key=lambda gap: sign * gap + 2 * rng.random(),
        )
        groups[name] = [[], []]
        # Occasionally put an amount on the same side (old or new) as its neighbours, or duplicate it.
        for i, cents in list(enumerate(accumulate(gaps)))[::sign]:
            groups[name][(i + (rng.random() < 0.1)) % 2] += [cents] * (
                1 + (rng.random() < 0.1)
            )
    df = make_pairing_input_df(spark, groups).selectExpr(
        "name AS lot", "is_old", "row_no", "bigint(amount * 100) AS cents"
    )
    actual = to_multiset(
        pairing._pair_along_chains(df, sign).withColumn("gap", expr("gap * 0.01"))
    )
    assert len(actual) > 2 * len(groups) and actual <= expected_greedy_pairs(groups)


def test_ambiguous_rows_are_paired_within_their_key(spark, odd_tables):
    snapshots = model.clean_snapshots(read_raw(spark, odd_tables).collect())
    groups = defaultdict(lambda: ({}, {}))
    for prev_id, next_id in pairwise(snapshots):
        for old_row_no, new_row_no, outcome in model.diff_snapshots(
            snapshots[prev_id], snapshots[next_id]
        ):
            row = (
                snapshots[next_id][new_row_no]
                if old_row_no is None
                else snapshots[prev_id][old_row_no]
            )
            if outcome.endswith("AMBIGUOUS") and row[5] is not None:
                groups[next_id, row[:5], row[7]][old_row_no is None][
                    new_row_no if old_row_no is None else old_row_no
                ] = row[5]
    expected = [
        (key[0], *pair)
        for key, sides in groups.items()
        for pair in model.greedy_pairs(*sides)
    ]
    assert expected and to_multiset(
        resolve_ambiguous_pairs(spark, odd_tables)
    ) == to_multiset(expected)
