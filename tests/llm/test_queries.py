"""Compare each query with a brute-force reference on sample, edge-case, empty and all-null tables."""

import zlib

import pytest
from tokenizers import Tokenizer

from snaptrail.llm import queries, queries_sql, settings
from snaptrail.llm.vocabularies import tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.sql_comparison import (
    assert_matches_sql,
    queries_with_sql,
    run_queries_concurrently,
)
from tests.support import to_multiset

QUERIES_WITH_SQL = queries_with_sql((queries, queries_sql))


def read_documents(folder):
    return read_rows(folder, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query, expected, columns",
    [
        (
            queries.document_quality,
            brute_force.expected_quality_counts,
            "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
        ),
        (
            queries.repeated_bytes,
            brute_force.expected_byte_dedup,
            "doc_id n_bytes n_removed n_spans kept_sha256",
        ),
        (
            queries.near_duplicates,
            brute_force.expected_near_duplicates,
            "doc_id n_shingles component_id",
        ),
        (
            queries.repeated_windows,
            brute_force.expected_window_dedup,
            "doc_id n_words n_removed kept_sha256",
        ),
        (
            queries.license_mentions,
            brute_force.expected_license_matches,
            "doc_id n_words n_base first_word last_word base_labels",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_document_query_matches_brute_force(spark, corpus, query, expected, columns):
    assert to_multiset(query(spark, corpus).select(columns.split())) == to_multiset(
        expected(read_documents(corpus))
    )


def test_archived_pages_match_brute_force(spark, corpus):
    expected = brute_force.expected_archived_pages(
        read_rows(corpus, "pages", "page_id", "html")
    )
    assert to_multiset(queries.archived_pages(spark, corpus)) == to_multiset(expected)


def test_language_is_undetermined_only_for_documents_without_letters(spark, corpus):
    rows = queries.document_languages(spark, corpus).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text in read_documents(corpus)
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected)
    assert {row.lang_pred for row in rows} <= {
        "und",
        *(lang for (lang,) in read_rows(corpus, "documents", "lang")),
    }
    assert all(0 <= row.score <= 1 for row in rows)


def test_pseudonymization_only_changes_documents_with_replacements(spark, corpus):
    output_rows = queries.pseudonymized_documents(spark, corpus).collect()
    input_rows = to_multiset(read_documents(corpus))
    assert to_multiset([row.doc_id] for row in output_rows) == to_multiset(
        [doc_id] for doc_id, _ in input_rows.elements()
    )
    assert all(
        ((row.doc_id, row.text) in input_rows) == (row.n_replaced == 0)
        for row in output_rows
    )


def test_benchmark_contamination_matches_brute_force(spark, corpus):
    expected = brute_force.expected_contamination(
        read_documents(corpus), read_rows(corpus, "benchmark", "item_id", "text")
    )
    assert to_multiset(queries.benchmark_contamination(spark, corpus)) == to_multiset(
        expected
    )


def test_token_round_trip_matches_reference_tokenizer(spark, corpus):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(settings.TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_documents(corpus):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                brute_force.sha256(",".join(map(str, ids))),
                brute_force.sha256(decoded),
            )
        )
    assert to_multiset(queries.token_round_trip(spark, corpus)) == to_multiset(expected)


def test_queries_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for name, run in run_queries_concurrently(
        spark, {name: query for name, (query, _) in QUERIES_WITH_SQL.items()}, data_dir
    ).items():
        assert_matches_sql(run, QUERIES_WITH_SQL[name][1], data_dir)
