"""Detect benchmark contamination in training documents by winnowing, using only DataFrame functions.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Adjacent windows usually share a
fingerprint, so each text has few of them, but texts with a common window always have one in common.
Each fingerprint match is expanded to its candidate windows, which are then compared word for word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snaptrail.llm.columns import (
    normalized_words,
    count_normalized_words,
    text_digest,
    index_range,
    let,
    array_or_empty,
    slice_array,
    text_or_empty,
    join_on_digest,
)
from snaptrail.llm.corpus import (
    broadcast_if_small,
    total_span_length,
    explode_words,
    merge_spans,
    split_word_segments,
)
from snaptrail.sources import scratch


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    text: str = "text",
) -> DataFrame:
    """Flag the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and
    punctuation. Items shorter than ``window`` form a single window, and items with no words are
    ignored. Rows sharing an id count as one item; items with a null id still match but are omitted
    from ``item_ids``. The k-gram size ``gram`` affects only performance.

    Adds ``hit_spans`` (maximal half-open intervals of zero-based word indices), ``item_ids`` (sorted),
    ``n_words``, ``n_hit`` and ``contaminated``. Null or empty text has no words and is never flagged.
    """
    hits_per_text = scratch.save_result(
        lambda: _aggregate_hits_per_text(
            _find_occurrences(docs, benchmark, window, gram, text)
        )
    )
    return (
        join_on_digest(
            docs,
            text,
            hits_per_text.frame,
            n_words=count_normalized_words(text_or_empty(text)),
        )
        .withColumns(
            {
                "hit_spans": array_or_empty("hit_spans"),
                "item_ids": array_or_empty("item_ids"),
            }
        )
        .withColumns(
            {
                "n_hit": total_span_length("hit_spans"),
                "contaminated": size("hit_spans") > 0,
            }
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, preserving the input schema."""
    contaminated = scratch.save_result(
        lambda: _find_occurrences(docs, benchmark, window, gram, text)
        .select("digest")
        .distinct()
    )
    return docs.join(
        contaminated.frame,
        text_digest(text) == contaminated.frame["digest"],
        "left_anti",
    )


def _aggregate_hits_per_text(occurrences: DataFrame) -> DataFrame:
    hits = scratch.save(occurrences).frame
    items = hits.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        merge_spans(hits, "digest")
        .withColumnRenamed("spans", "hit_spans")
        .join(items, "digest")
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, text: str
) -> DataFrame:
    """Find benchmark window matches per distinct text: ``digest``, ``start``, ``end``, ``item_id``."""
    if not 1 <= gram <= window:
        raise ValueError(
            "A gram needs at least one word, and no more than a window has"
        )
    windows = scratch.save(
        _item_windows(benchmark, window), widths=collect_set(size("words"))
    )
    # Items that are shorter than a window are winnowed at their own width. Usually there are none.
    widths = sorted(windows.measured["widths"]) or [window]
    item_fingerprints = _winnow(
        windows.frame.selectExpr("words AS segment"), widths, gram
    ).where("width = size(segment)")
    fingerprint_lookup = scratch.save(
        item_fingerprints.select("fingerprint", "width").distinct()
    )
    # A k-gram remains in up to this many subsequent windows, so they need no separate fingerprint.
    max_shift_expr = f"greatest(width - {gram}, 0)"
    return (
        _winnow(split_word_segments(docs, text, widths[-1] - 1), widths, gram)
        .selectExpr("*", f"slice(segment, at + 1, width + {max_shift_expr}) AS passage")
        .join(broadcast_if_small(fingerprint_lookup), ["fingerprint", "width"])
        .selectExpr("*", "explode(sequence(0, size(passage) - width)) AS shift")
        .selectExpr(
            "digest",
            "offset + at + shift AS start",
            "slice(passage, shift + 1, width) AS words",
        )
        .join(broadcast_if_small(windows), "words")
        .selectExpr("digest", "start", "start + size(words) AS end", "item_id")
        .distinct()
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as ``words`` arrays."""

    def build_windows(words: Column) -> Column:
        n_windows = greatest(size(words) - window + 1, least(size(words), lit(1)))
        return transform(
            index_range(n_windows),
            lambda start: slice_array(words, start, start + window),
        )

    return benchmark.select(
        "item_id",
        explode(let(normalized_words(text_or_empty("text")), build_windows)).alias(
            "words"
        ),
    ).distinct()


def _winnow(segments: DataFrame, widths: Sequence[int], gram: int) -> DataFrame:
    """Return each window's start ``at``, ``fingerprint`` and ``width``, unless the previous window selected the same k-gram."""
    hashed_words = explode_words(
        segments.withColumn("hashes", transform("segment", lambda word: xxhash64(word)))
    )
    # Index 0 refers to the word and k-gram that just left the sliding window.
    df = hashed_words.withColumns(
        {
            f"word_{n}": get("hashes", col("at") + (n - 1))
            for n in range(max(widths) + 1)
        }
    )
    fingerprints = []
    for width in widths:
        gram_size = min(gram, width)
        gram_hashes = {
            f"gram_{gram_size}_{n}": xxhash64(
                *(f"word_{n + shift}" for shift in range(gram_size))
            )
            for n in range(width - gram_size + 2)
        }
        evicted_hash, *window_hashes = map(col, gram_hashes)
        min_hash = least(*window_hashes) if window_hashes[1:] else window_hashes[0]
        is_new = (
            (col("at") == 0)
            | (evicted_hash <= min_hash)
            | (window_hashes[-1] == min_hash)
        )
        in_bounds = col("at") + width <= size("segment")
        fingerprints.append(
            struct(
                when(in_bounds & is_new, min_hash).alias("fingerprint"),
                lit(width).alias("width"),
            )
        )
        df = df.withColumns(gram_hashes)
    return df.select(*segments.columns, "at", inline(array(*fingerprints))).where(
        "fingerprint IS NOT NULL"
    )
