import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrail.llm import jaccard
from snaptrail.llm.divide_skip import divide_skip, merge_skip
from snaptrail.sources.frames import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_column,
    replace_random_words,
    make_documents_df,
    generate_text,
    read_rows,
)
from tests.support import to_multiset

SORTED_TOKEN_LISTS = st.lists(
    st.sets(st.integers(0, 30), min_size=1).map(sorted), max_size=25
)


@pytest.mark.parametrize("search", [merge_skip, divide_skip])
@settings(max_examples=400, deadline=None)
@given(SORTED_TOKEN_LISTS, st.integers(1, 12), st.sets(st.integers(0, 30)))
def test_occurrence_search_matches_brute_force_counts(
    search, posting_lists, threshold, excluded_ids
):
    counts = sorted(
        item for item in Counter(sum(posting_lists, [])).items() if item[1] >= threshold
    )
    assert list(search(posting_lists, threshold)) == counts

    def next_candidate_id(min_id):
        return min(set(range(min_id, 31)) - excluded_ids, default=math.inf)

    assert list(search(posting_lists, threshold, next_candidate_id)) == [
        item for item in counts if item[0] not in excluded_ids
    ]


def generate_near_duplicate_texts(seed):
    """Generate variants above and below the similarity threshold, a chain of cumulative edits, and templated pages."""
    rng = random.Random(seed)
    base = generate_text(seed, 120)
    template = generate_text(f"t{seed}", 90)
    edit_chain = [generate_text(f"c{seed}", 100)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1 + step % 3 // 2))
    variants = [
        replace_random_words(base, rng.random(), rng.randint(1, 4)) for _ in range(70)
    ]
    pages = [
        f"{template} {generate_text(rng.random(), rng.randint(6, 25))}"
        for _ in range(30)
    ]
    texts = (
        variants
        + edit_chain
        + pages
        + [" ".join(base.split()[offset:]) for offset in range(0, 60, 9)]
        + variants[:5]
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "seed, cell_weight, width, percent",
    [(1, 200_000, 5, 80), (2, 6000, 5, 80), (3, 9000, 2, 93)],
)
def test_components_and_pairs_match_brute_force(
    spark, seed, cell_weight, width, percent
):
    texts = generate_near_duplicate_texts(seed)
    docs_df = make_documents_df(spark, texts)
    components_df = jaccard.near_duplicate_components(
        docs_df, width, percent, cell_weight=cell_weight
    )
    assert to_multiset(components_df.drop("text")) == to_multiset(
        brute_force.expected_near_duplicates(list(enumerate(texts)), width, percent)
    )

    shingle_sets = [
        brute_force.shingles(text if texts.index(text) == i else "", width)
        for i, text in enumerate(texts)
    ]
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in brute_force.linked_pairs(shingle_sets, percent)
    ]
    assert to_multiset(
        jaccard.find_similar_pairs(
            docs_df, width, percent, cell_weight=cell_weight
        ).drop("similarity")
    ) == to_multiset(expected)


def test_components_match_brute_force_without_broadcast(spark, crowded):
    texts = generate_near_duplicate_texts(4)
    components_df = jaccard.near_duplicate_components(
        make_documents_df(spark, texts), cell_weight=20_000
    )
    assert to_multiset(components_df.drop("text")) == to_multiset(
        brute_force.expected_near_duplicates(list(enumerate(texts)))
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = [*generate_near_duplicate_texts(5), None, "", ""]
    link_counts = Counter(
        doc_id
        for pair in brute_force.linked_pairs(list(map(brute_force.shingles, texts)))
        for doc_id in pair
    )
    expected = [
        (*row, link_counts[row[0]])
        for row in brute_force.expected_near_duplicates(list(enumerate(texts)))
    ]
    components_df = jaccard.near_duplicate_components(
        make_documents_df(spark, texts), cell_weight=30_000, count_links=True
    )
    assert to_multiset(components_df.drop("text")) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    assert collect_column(
        jaccard.near_duplicate_components(make_documents_df(spark, texts)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_row_per_component(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    rows = read_rows(odd_corpus, "documents", "doc_id", "text")
    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    components = set(
        map(
            frozenset,
            brute_force.components(len(rows), brute_force.linked_pairs(shingle_sets)),
        )
    )
    expected = [
        min((rows[i] for i in members), key=lambda row: (row[0] is None, row[0]))
        for members in components
    ]
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == to_multiset(expected)
