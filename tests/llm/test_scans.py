"""Tests for decontamination and license scanning, the two operators that use only built-in DataFrame functions."""

import random

import pytest

from snaptrail.llm import queries
from snaptrail.llm.corpus import SEGMENT_WORDS
from snaptrail.llm.decontamination import drop_contaminated, mark_contamination
from snaptrail.llm.license_templates import NOTICES, TEMPLATES, Template
from snaptrail.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import collect_column, make_documents_df, generate_text
from tests.support import to_multiset, capture_job_metrics


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.license_mentions]
)
def test_query_plans_have_no_python_udfs_or_cross_joins(spark, odd_corpus, query):
    with capture_job_metrics(spark) as metrics:
        query(spark, odd_corpus).collect()
    plans = " ".join(metrics.plans)
    assert "xxhash64" in plans
    assert not any(
        name in plans for name in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )


def test_detects_full_window_at_every_offset_and_ignores_shorter_overlap(spark):
    benchmark_words = [f"w{i}" for i in range(25)]
    offsets = range(2 * SEGMENT_WORDS + 3)
    texts = [
        f"{generate_text(n, n)} {' '.join(benchmark_words[n % 16 : n % 16 + size])} end"
        for size in (10, 9)
        for n in offsets
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [" ".join(benchmark_words)]),
    )
    assert collect_column(marked_df, "hit_spans") == [
        [(n, n + 10)] for n in offsets
    ] + [[]] * len(offsets)


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 1), (6, 6)])
def test_contamination_matches_brute_force_with_ties_from_two_word_vocabulary(
    spark, either_path, window, gram
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(300))) for _ in range(60)]
    benchmark_texts = [
        " ".join(rng.choices("ab", k=size)) for size in (30, 14, 9, 8)
    ] + ["a " * 20, "b b b b"]
    expected = [
        row[:4]
        for row in brute_force.expected_contamination(
            enumerate(texts), enumerate(benchmark_texts), window
        )
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, benchmark_texts)
    marked_df = mark_contamination(docs_df, benchmark_df, window, gram)
    assert to_multiset(
        marked_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)")
    ) == to_multiset(expected)
    uncontaminated_ids = [doc_id for doc_id, _, n_hit, _ in expected if not n_hit]
    assert (
        collect_column(drop_contaminated(docs_df, benchmark_df, window, gram), "doc_id")
        == uncontaminated_ids
    )


def test_license_scan_finds_every_template_with_correct_span(spark, either_path):
    offsets = range(SEGMENT_WORDS - 20, SEGMENT_WORDS - 20 + len(TEMPLATES))
    texts = [
        f"{generate_text(n, n)} {template.text.upper()} {generate_text(0, 9)}"
        for n, template in zip(offsets, TEMPLATES)
    ]
    matches = collect_column(
        scan_licenses(make_documents_df(spark, texts)), "license_matches"
    )
    for n, template, doc_matches in zip(offsets, TEMPLATES, matches):
        assert (
            n,
            n + len(brute_force.tokenize_words(template.text)),
            template.label,
            1.0,
        ) in doc_matches


def test_license_scan_tolerates_small_edits_but_not_truncation_or_reordering(spark):
    (notice,) = [template for template in NOTICES if template.label == "mit-notice"]
    words = brute_force.tokenize_words(notice.text)
    n_words = len(words)
    variants = [
        words[:12] + ["three", "more", "words"] + words[12:30] + words[32:],
        words[:20] + ["other"] + words[21:],
        words * 2,
        words[: n_words // 2],
        [
            word
            for start in reversed(range(0, n_words, 5))
            for word in words[start : start + 5]
        ],
    ]
    result_df = scan_licenses(
        make_documents_df(spark, list(map(" ".join, variants))), [notice]
    )
    assert [
        [(start, end, score) for start, end, _, score in doc_matches]
        for doc_matches in collect_column(result_df, "license_matches")
    ] == [
        [(0, n_words + 1, (n_words - 2) / (n_words + 1))],
        [(0, n_words, (n_words - 1) / n_words)],
        [(0, n_words, 1), (n_words, 2 * n_words, 1)],
        [],
        [],
    ]


def test_license_scan_handles_single_word_repetitive_empty_and_missing_templates(spark):
    docs_df = make_documents_df(spark, ["No no no no, WTFPL.", None])
    templates = [
        Template("echo", "no no no"),
        Template("empty", "?"),
        *[Template("short", "wtfpl")] * 2,
    ]
    assert collect_column(
        scan_licenses(docs_df, templates, gram=2), "license_matches"
    ) == [
        [(0, 3, "echo", 1), (1, 4, "echo", 1), (4, 5, "short", 1)],
        [],
    ]
    assert collect_column(scan_licenses(docs_df, []), "license_score") == [0, 0]
