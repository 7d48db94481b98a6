import random

from snaptrail.operators.components import find_component_roots
from snaptrail.operators.description_rules import find_conflicts
from snaptrail.operators.spelling import cluster_spellings
from snaptrail.queries.common import read_current
from snaptrail.sources.frames import create_literal_df, read_table
from tests.support import to_multiset


def test_component_root_is_minimum_node_for_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [(node, node + 1) for node in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(250, leaf) for leaf in range(200, 300)] + [(400, 400), (0, 1), (1, 0)]
    edges_df = create_literal_df(
        spark,
        {"one": "bigint", "other": "bigint"},
        [{"one": a, "other": b} for a, b in edges],
    )
    non_root_nodes = [*range(1, 61), *range(101, 160), *range(201, 300)]
    assert to_multiset(find_component_roots(edges_df)) == to_multiset(
        (node, node // 100 * 100) for node in non_root_nodes
    )


def test_names_are_clustered_by_single_edits_at_any_position(spark):
    long_prefix = "x" * 1500
    names = [
        "Caja",
        " CAJA",
        "cara",
        "caras",
        "acja",
        f"{long_prefix}a",
        f"{long_prefix}b",
        f"{long_prefix}cd",
        " ",
        None,
    ]
    clusters_df = cluster_spellings(
        create_literal_df(
            spark, {"name": "string"}, [{"name": name} for name in names]
        ),
        "name",
    )
    assert to_multiset(clusters_df) == to_multiset(
        [
            ("caja", 2, "caja", 3),
            ("cara", 1, "caja", 3),
            ("caras", 1, "caja", 3),
            ("acja", 1, "acja", 1),
            (f"{long_prefix}a", 1, f"{long_prefix}a", 2),
            (f"{long_prefix}b", 1, f"{long_prefix}a", 2),
            (f"{long_prefix}cd", 1, f"{long_prefix}cd", 1),
        ]
    )


def test_joined_and_inlined_rules_find_same_conflicts(spark, odd_tables):
    current_df = read_current(spark, odd_tables)
    rules_df = read_table(spark, odd_tables, "description_rules")
    inline_result = to_multiset(find_conflicts(current_df, rules_df))
    assert (
        inline_result
        and to_multiset(find_conflicts(current_df, rules_df, max_inline_rules=0))
        == inline_result
    )
