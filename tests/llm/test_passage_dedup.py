"""Tests for byte- and word-level passage deduplication and the underlying suffix sort and rolling hash."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrail.llm import suffix_sort
from snaptrail.llm.rolling import BASE, rolling_hashes
from snaptrail.llm.substring_dedup import remove_repeated_windows
from snaptrail.llm.suffix_dedup import SEGMENT_BYTES, remove_repeated_bytes
from snaptrail.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpora import collect_column, make_documents_df, generate_text

RUNS = st.tuples(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=7).map(bytes),
    st.integers(1, 90),
)
REPETITIVE_BYTES = st.lists(RUNS, min_size=1, max_size=5).map(
    lambda runs: b"".join(pattern * repeats for pattern, repeats in runs)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=300, deadline=None)
@given(
    REPETITIVE_BYTES,
    st.integers(1, 3),
    st.integers(1, 3),
    st.sampled_from([1, 50, 10_000]),
)
def test_concatenated_buckets_match_suffix_array(text, repeats, step, limit):
    text *= repeats
    offsets = range(0, len(text), step)
    suffix_array = np.concatenate(
        list(SuffixSorter(text).sorted_buckets(np.array(offsets), limit))
    )
    assert suffix_array.tolist() == sorted(offsets, key=lambda start: text[start:])


def test_suffix_sort_handles_keys_too_wide_to_pack(monkeypatch):
    monkeypatch.setattr(suffix_sort._SortState, "key_bits", 0)
    text = (generate_text(1, 60) * 4).encode()
    suffix_array = np.concatenate(
        list(SuffixSorter(text).sorted_buckets(np.arange(len(text))))
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=20), st.integers(1, 6))
def test_rolling_hashes_match_polynomial_hash_of_each_window(values, width):
    windows = brute_force.sliding_windows(values, width)
    expected = [
        sum(value * BASE**exponent for exponent, value in enumerate(window, 1)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint64), width).tolist() == expected


def generate_texts_with_shared_passages(seed):
    """Generate texts that mix random slices of a few shared passages with unique content."""
    rng = random.Random(seed)
    passages = [generate_text(f"shared {i}", 60, "bb") for i in range(3)]

    def generate_fragment():
        shared_slice = rng.choice(passages)[
            rng.randrange(200) : rng.randrange(200, 500)
        ]
        return rng.choice(
            [
                shared_slice,
                shared_slice,
                generate_text(rng.random(), 25),
                "la " * rng.randrange(30),
                "\n\t",
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for _ in range(150)
    ]
    return texts + texts[:5]


@pytest.mark.parametrize(
    "length, passes, shard_bytes",
    [(8, 1, 1 << 20), (50, 3, 200), (131, 2, 1), (400, 1, 500)],
)
def test_byte_dedup_matches_brute_force_across_shard_sizes(
    spark, length, passes, shard_bytes
):
    texts = generate_texts_with_shared_passages(length)
    encoded = [text.encode() for text in texts]
    expected = list(
        map(
            bytes,
            map(
                brute_force.drop_covered,
                encoded,
                brute_force.duplicate_coverage_masks(encoded, length),
            ),
        )
    )
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, texts), length, passes=passes, shard_bytes=shard_bytes
    )
    assert collect_column(deduplicated_df, "kept_bytes") == expected


def test_byte_dedup_requires_min_length_and_spans_segments_but_not_documents(spark):
    def generate_hex(seed, size):
        return random.Random(seed).randbytes(size).hex()[:size]

    at_min_length = generate_hex(1, 400)
    too_short = generate_hex(2, 399)
    split_passage = generate_hex(3, 600)
    texts = [
        f"{generate_hex(4, SEGMENT_BYTES - 201)}<{at_min_length}>{too_short}.",
        f"({at_min_length}){too_short}!",
        split_passage,
    ]
    texts += [
        generate_hex(5, 200) + split_passage[:300],
        split_passage[300:] + generate_hex(6, 200),
        "z" * 400,
        "y" * 401,
    ]
    assert collect_column(
        remove_repeated_bytes(make_documents_df(spark, texts)), "removed_spans"
    ) == [
        [(SEGMENT_BYTES - 200, SEGMENT_BYTES + 200)],
        [(1, 401)],
        *[[]] * 4,
        [(0, 401)],
    ]


@pytest.mark.parametrize("width, passes", [(1, 1), (4, 3), (20, 2)])
def test_window_dedup_matches_brute_force(spark, width, passes):
    texts = generate_texts_with_shared_passages(width)
    words = list(map(brute_force.split_on_whitespace, texts))
    expected = list(
        map(
            brute_force.drop_covered,
            words,
            brute_force.duplicate_coverage_masks(words, width),
        )
    )
    deduplicated_texts = collect_column(
        remove_repeated_windows(make_documents_df(spark, texts), width, passes=passes),
        "kept_text",
    )
    assert list(map(brute_force.split_on_whitespace, deduplicated_texts)) == expected


def test_window_dedup_merges_adjacent_spans_and_preserves_remaining_whitespace(spark):
    texts = [" keep\tthis\na b c d e f\n\nand  a b c", "a\nb c", "d e f", "A b c", None]
    deduplicated_df = remove_repeated_windows(make_documents_df(spark, texts), 3)
    assert collect_column(deduplicated_df, "removed_spans") == [
        [(2, 8), (9, 12)],
        [(0, 3)],
        [(0, 3)],
        [],
        [],
    ]
    assert collect_column(deduplicated_df, "kept_text") == [
        " keep\tthis\nand  ",
        "",
        "",
        "A b c",
        "",
    ]
