"""Language identification using one unigram model per language over a shared, pretrained vocabulary.

Each model assigns a probability to every subword piece. A word's probability is the product of its
piece probabilities, summed over all segmentations (Kudo, "Subword Regularization", 2018). The forward
algorithm computes that sum, and expectation-maximization fits the probabilities. The vocabulary is
fixed. Words are lowercased runs of letters and marks, each prefixed with a space.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    concat,
    exists,
    explode,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from snaptrail.llm.blocks import block_bounds, iter_blocks, map_blocks
from snaptrail.llm.columns import text_or_empty, with_struct_fields
from snaptrail.llm.lattice import Lattice, PieceTrie
from snaptrail.sources import scratch

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NON_WORD_PATTERN = r"[^\p{L}\p{M}]+"
MAX_LANGUAGES = 500
# Probability mass spread uniformly, so an unseen piece has the same probability in every language.
SMOOTHING = 0.01
# Per-task memory limits, in text bytes times languages, for a block of documents and for a lattice.
BLOCK_CELLS = 32 << 20
LATTICE_CELLS = 256 << 10


class LanguageModel(NamedTuple):
    languages: Sequence[str]
    trie: PieceTrie
    # One row per piece and one column per language.
    log_probs: np.ndarray


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on a sample of at most ``texts_per_language`` distinct, untruncated texts per label.

    Sampling depends only on text content, not on row order or ids. Rows with a null label or no
    letters are skipped; if no rows remain, the model has no languages. Each iteration runs a Spark
    job that collects only one aggregate per language and piece to the driver.
    """
    labelled = docs.select(
        col(label).cast("string").alias("lang"), _to_valid_utf8(text).alias("text")
    )
    labelled = labelled.where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    # Counting duplicates would undersample a heavily duplicated language, possibly leaving its sample empty.
    distinct_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(distinct_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    model = LanguageModel(
        list(counts),
        PieceTrie(pieces),
        np.full((len(pieces), len(counts)), -np.log(len(pieces))),
    )
    if not counts:
        return model

    with scratch.scope():
        words = scratch.save(
            _count_sampled_words(labelled, counts, texts_per_language)
        ).frame
        for _ in range(iterations):
            expected = words.mapInArrow(
                partial(_compute_expected_counts, model=model),
                "language int, piece bigint, uses double",
            )
            totals = (
                expected.groupBy("language", "piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = np.zeros_like(model.log_probs)
            piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = (
                totals["uses"].to_numpy()
            )
            probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
            model = model._replace(
                log_probs=np.log((1 - SMOOTHING) * probs + SMOOTHING / len(pieces))
            )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Uses a uniform prior and breaks ties by language name. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    Does not trigger a shuffle.
    """
    return with_struct_fields(docs, _prediction_column(model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``allowed_languages`` with a score of at least ``min_score``.

    All of the model's languages are allowed by default. A model with no languages cannot classify
    anything, so it keeps every row whose text contains a letter.
    """
    if not model.languages:
        return docs.where(text_or_empty(text).rlike(LETTER_PATTERN))
    languages = list(
        model.languages if allowed_languages is None else allowed_languages
    )
    predictions = array(_prediction_column(model, text))
    return docs.where(
        exists(
            predictions,
            lambda pred: pred.lang_pred.isin(languages) & (pred.score >= min_score),
        )
    )


def _to_valid_utf8(text: str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _count_sampled_words(
    labelled: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the texts with the lowest hashes and return the ``count`` of each ``word`` per ``language`` index."""
    language_index = array_position(lit(list(text_counts)), col("lang")).cast("int") - 1
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    return (
        labelled.select(language_index.alias("language"), "text")
        .where(
            sample_key
            * lit([float(count) for count in text_counts.values()])[col("language")]
            < limit
        )
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("language").orderBy(sample_key)),
        )
        .where(col("place") <= limit)
        .select(
            "language", explode(split(lower("text"), NON_WORD_PATTERN)).alias("word")
        )
        .where("word != ''")
        .groupBy("language", concat(lit(" "), "word").cast("binary").alias("word"))
        .count()
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.log_probs)
    for block in iter_blocks(batches, "word", LATTICE_CELLS // 4):
        for language in block["language"].unique().to_pylist():
            rows = block.filter(pc.equal(block["language"], language))
            lattice = Lattice(model.trie, rows["word"].to_pylist())
            counts[:, language] += lattice.expected_counts(
                model.log_probs[:, language], rows["count"].to_numpy()
            )
    pieces, languages = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": languages.astype(np.int32),
            "piece": pieces,
            "uses": counts[pieces, languages],
        }
    )


def _prediction_column(model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    limit = BLOCK_CELLS // max(len(model.languages), 4)
    return map_blocks(
        _to_valid_utf8(text),
        partial(_predict_block, model=model),
        "struct<lang_pred: string, score: double>",
        limit,
    )


def _predict_block(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    log_likelihoods = text_log_likelihoods(texts, model)
    posterior = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
    predictions = pa.array(model.languages).take(log_likelihoods.argmax(axis=1))
    fields = [
        pc.if_else(has_letter, predictions, UNDETERMINED),
        pc.if_else(has_letter, posterior.round(6), 0.0),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def text_log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods of shape (texts, languages), scoring each distinct word in the block once."""

    def score_tokens(tokens: pa.Array) -> np.ndarray:
        return _sum_per_list(
            pc.split_pattern_regex(pc.utf8_lower(tokens), NON_WORD_PATTERN), score_words
        )

    def score_words(words: pa.Array) -> np.ndarray:
        prefixed_words = pc.binary_join_element_wise("", words, " ").cast(pa.binary())
        scores = np.zeros((len(words), len(model.languages)))
        for start, size in block_bounds(
            prefixed_words, LATTICE_CELLS // max(len(model.languages), 4)
        ):
            lattice = Lattice(
                model.trie,
                prefixed_words.slice(start, size).to_numpy(zero_copy_only=False),
            )
            scores[start : start + size] = lattice.log_likelihoods(model.log_probs)
        scores[pc.binary_length(words).to_numpy() == 0] = 0
        return scores

    # Split on whitespace first: it is much faster than the regex, which then runs only on distinct tokens.
    return _sum_per_list(pc.ascii_split_whitespace(texts), score_tokens)


def _sum_per_list(lists: pa.ListArray, score_distinct) -> np.ndarray:
    encoded = lists.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(lists).to_numpy()
    codes = encoded.indices.to_numpy()
    columns = np.ascontiguousarray(score_distinct(encoded.dictionary).T)
    return np.stack(
        [np.bincount(row_ids, column[codes], len(lists)) for column in columns], axis=1
    ).astype(float)
