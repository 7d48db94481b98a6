import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, upper

from snaptrail.llm import language, queries, settings
from snaptrail.llm.lattice import Lattice, PieceTrie
from snaptrail.sources.frames import read_table
from tests.llm.corpora import (
    SYLLABLES,
    collect_column,
    make_documents_df,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import to_multiset

PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"abc",
    b"bc",
    b"ca",
    b"aa",
    b"abca",
    b"cabca",
]
WORDS = [b"a", b"abcabca", b"aaaaaa", b"cb", b"bcaab"]
LOG_PROBS = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2)).T


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        np.log(
            sum(
                np.exp(LOG_PROBS[piece_ids].sum(axis=0))
                for piece_ids in segmentations(word)
            )
        )
        for word in WORDS
    ]
    assert Lattice(PieceTrie(PIECES), WORDS).log_likelihoods(
        LOG_PROBS
    ) == pytest.approx(np.array(expected))


def test_expected_counts_are_weighted_by_segmentation_probability():
    weights = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights):
        segmentation_probs = [
            (piece_ids, math.exp(LOG_PROBS[piece_ids, 0].sum()))
            for piece_ids in segmentations(word)
        ]
        for piece_ids, prob in segmentation_probs:
            np.add.at(
                expected,
                piece_ids,
                weight * prob / sum(prob for _, prob in segmentation_probs),
            )
    assert Lattice(PieceTrie(PIECES), WORDS).expected_counts(
        LOG_PROBS[:, 0], weights
    ) == pytest.approx(expected)


def test_long_word_is_scored_without_truncation():
    scores = Lattice(PieceTrie(PIECES), [b"z" * 100_000, b"y"]).log_likelihoods(
        LOG_PROBS
    )
    assert scores == pytest.approx(LOG_PROBS[list(b"zy")] * [[100_000], [1]])


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return language.fit_languages(
        read_table(spark, odd_corpus, "documents"), settings.load_language_pieces(spark)
    )


def test_language_identification_and_filtering_use_full_text(spark, model):
    texts = [
        *(generate_text("new", 12, lang) for lang in SYLLABLES),
        generate_text(1, 12, "cc").upper(),
        None,
        "",
        "12 + 3",
    ]
    texts.append(f"{generate_text(2, 2000, 'aa')} {generate_text(3, 30_000, 'bb')}")
    predictions_df = language.identify_languages(make_documents_df(spark, texts), model)
    assert collect_column(predictions_df, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "cc",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert collect_column(predictions_df, "score") == [1, 1, 1, 1, 0, 0, 0, 1]
    assert collect_column(
        language.filter_by_language(make_documents_df(spark, texts), model), "doc_id"
    ) == [0, 1, 2, 3, 7]
    assert collect_column(
        language.filter_by_language(make_documents_df(spark, texts), model, ["cc"]),
        "doc_id",
    ) == [2, 3]


def test_ties_resolve_to_first_language(spark):
    docs_df = make_documents_df(spark, ["abc", "abc"]).withColumn(
        "lang", expr("IF(doc_id = 0, 'y', 'x')")
    )
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df, PIECES)
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == Counter(
        {("x", 0.5): 2}
    )


def test_fits_language_with_only_duplicate_texts(spark):
    docs_df = make_documents_df(spark, ["abc"] * 500 + ["xyz"]).withColumn(
        "lang", upper("text")
    )
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df, PIECES, texts_per_language=1)
    )
    high_confidence_df = predictions_df.where("score > 0.9").select("text", "lang_pred")
    assert to_multiset(high_confidence_df.distinct()) == to_multiset(
        [("abc", "ABC"), ("xyz", "XYZ")]
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = make_documents_df(spark, ["abc", "1"]).withColumn("lang", lit(None))
    empty_model = language.fit_languages(docs_df, PIECES)
    assert collect_column(
        language.identify_languages(docs_df, empty_model), "lang_pred"
    ) == ["und", "und"]
    assert collect_column(
        language.filter_by_language(docs_df, empty_model), "text"
    ) == ["abc"]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    rows = read_rows(sample_corpus, "documents", "doc_id", "text", "lang")
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample_corpus).collect()
    }
    is_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang in rows
        if predictions[doc_id].held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98

    masked_rows = [
        (doc_id, text, "wrong" if predictions[doc_id].held_out else lang)
        for doc_id, text, lang in reversed(rows)
    ]
    assert to_multiset(
        queries.document_languages(spark, write_tables(tmp_path, masked_rows))
    ) == to_multiset(predictions.values())
