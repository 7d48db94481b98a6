import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from snaptrail.operators import skew
from snaptrail.sources.frames import create_literal_df
from tests.support import to_multiset, executed_plan

TYPES = {"team": "string", "place": "bigint", "points": "bigint", "bonus": "bigint"}


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one null), many small groups and sparse `place` values."""
    rng = random.Random(1)
    teams = [None] * 60 + ["large"] * 90 + [f"small-{i // 2}" for i in range(50)]
    places = rng.sample(range(1 << 60), len(teams))
    return [
        {
            "team": team,
            "place": place,
            "points": rng.randrange(-5, 9),
            "bonus": rng.choice([None, rng.randrange(99)]),
        }
        for team, place in zip(teams, places)
    ]


def test_window_functions_match_reference_implementation(spark, either_path, rows):
    def apply_windows(df, windows):
        df = windows.totals(df, ["team"], {"size": F.count("*")})
        df = windows.preceding(df, ["team"], ["place"], "points", 3)
        return windows.running(
            df, ["team"], ["place"], sums=["points"], maxima=["bonus"]
        )

    expected = []
    for row in rows:
        team_rows = sorted(
            (r for r in rows if r["team"] == row["team"]), key=lambda r: r["place"]
        )
        window_rows = team_rows[: team_rows.index(row) + 1]
        points = [r["points"] for r in window_rows]
        max_bonus = max(
            (r["bonus"] for r in window_rows if r["bonus"] is not None), default=None
        )
        expected.append(
            (
                row["team"],
                row["place"],
                sum(points),
                max_bonus,
                len(team_rows),
                len(window_rows),
                points[-4:-1],
            )
        )
    assert to_multiset(
        skew.apply_per_group(
            create_literal_df(spark, TYPES, rows), ["team"], apply_windows
        )
    ) == to_multiset(expected)


def test_only_skewed_groups_are_split_across_partitions(spark, crowded, rows):
    def get_partition_ids(df, windows):
        numbered_df = windows.position(df, ["team"], ["place"], "position")
        return numbered_df.select("team", spark_partition_id().alias("task"))

    partitions_df = skew.apply_per_group(
        create_literal_df(spark, TYPES, rows), ["team"], get_partition_ids
    ).distinct()
    assert {
        row.team
        for row in partitions_df.groupBy("team").count().where("count > 1").collect()
    } == {None, "large"}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_matches_regular_join(spark, either_path, rows, how):
    df = create_literal_df(spark, TYPES, rows)
    lookup_df = df.where("team NOT LIKE '%1'").groupBy("team").count()
    assert to_multiset(
        skew.skew_safe_join(df, lookup_df, ["team"], how)
    ) == to_multiset(df.join(lookup_df, "team", how))


def test_skew_safe_join_salts_keys_when_lookup_cannot_be_broadcast(
    spark, crowded, configure, rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = create_literal_df(spark, TYPES, rows)
    plan = executed_plan(skew.skew_safe_join(df, df.groupBy("team").count(), ["team"]))
    assert "_salt" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("count", [0, 1, 200])
def test_global_row_numbers_are_consecutive(spark, either_path, rows, count):
    numbered_df = skew.with_overall_position(
        create_literal_df(spark, TYPES, rows[:count]), [desc("place")]
    )
    expected = enumerate(
        sorted((row["place"] for row in rows[:count]), reverse=True), start=1
    )
    assert to_multiset(numbered_df.select("position", "place")) == to_multiset(expected)
