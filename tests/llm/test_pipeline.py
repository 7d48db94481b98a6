import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snaptrail.llm import settings
from snaptrail.llm.vocabularies import tokenizer_path
from snaptrail.sources.frames import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import to_multiset


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email address is synthetic test data.
    original_text = generate_text(1, 200)
    benchmark_text = generate_text(2, 30)
    pii_text = f"{generate_text(3, 40)} kim@example.org"
    documents = [
        (9, original_text, "aa"),
        (4, replace_random_words(original_text, 1, 1), "aa"),
        (5, original_text, None),
        (6, "12 + 34", "aa"),
    ]
    documents += [
        (7, f"{generate_text(4, 50)} {benchmark_text}", "aa"),
        (8, pii_text, "aa"),
    ]
    documents += [(10, generate_text(5, 60, "cc"), "cc"), (11, None, "aa")]
    rows = (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents, [(0, benchmark_text)])
        )
        .orderBy("doc_id")
        .collect()
    )

    assert [row.doc_id for row in rows] == [4, 8, 10]
    assert (
        rows[1].text[:-15] == pii_text[:-15]
        and "kim@" not in rows[1].text
        and rows[2].text == generate_text(5, 60, "cc")
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(settings.TOKENIZER_FILE))
    for row in rows:
        assert (
            row.token_ids == reference_tokenizer.encode(row.text).ids
            and row.round_trips
            and row.n_chars == len(row.text)
        )


def test_pipeline_deduplicates_and_decontaminates_sample_corpus(spark, sample_corpus):
    docs_df = read_table(spark, sample_corpus, "documents")
    known_language_df = corpus_pipeline.filter_known_languages(
        spark, docs_df, sample_corpus
    )
    rows = known_language_df.select("doc_id", "text").collect()
    assert len(rows) >= 0.995 * len(read_rows(sample_corpus, "documents", "doc_id"))
    canonical_ids = {
        doc_id
        for doc_id, _, component_id in brute_force.expected_near_duplicates(rows)
        if doc_id == component_id
    }
    contamination_rows = brute_force.expected_contamination(
        rows, read_rows(sample_corpus, "benchmark", "item_id", "text")
    )
    expected = [
        [doc_id]
        for doc_id, *_, contaminated in contamination_rows
        if doc_id in canonical_ids and not contaminated
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, sample_corpus).select("doc_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus", "null_corpus"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_tables(spark, request, tables, name, stage):
    corpus_dir = request.getfixturevalue(tables)
    docs_df = read_table(spark, corpus_dir, "documents")
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "bpe":
        assert to_multiset(result_df.select("doc_id", "round_trips")) == to_multiset(
            docs_df.selectExpr("doc_id", "true")
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            to_multiset(result_df) == to_multiset(docs_df)
            if name == "pii"
            else to_multiset(result_df) <= to_multiset(docs_df)
        )
