"""Remove duplicate word sequences across the corpus by counting Rabin-Karp hashes."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from snaptrail.llm.blocks import map_values, concat_ranges
from snaptrail.llm.columns import (
    text_bytes,
    let,
    array_or_empty,
    with_struct_fields,
    join_on_digest,
)
from snaptrail.llm.corpus import total_span_length, distinct_texts, save_texts
from snaptrail.llm.repeats import Occurrences, find_repeated_occurrences
from snaptrail.llm.rolling import SECOND_BASE, rolling_hashes, word_hashes
from snaptrail.session import bind_to_session
from snaptrail.sources import scratch

WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_windows(
    docs: DataFrame, width: int = 35, text: str = "text", passes: int = 2
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once in the corpus.

    Words are delimited by ASCII whitespace and compared exactly. Repeats within a document also
    count. All occurrences are removed, so a duplicated document loses all its words unless it is
    shorter than one window. Duplicates are detected on the input and not rechecked after removal.

    Adds ``removed_spans`` (maximal half-open intervals of 0-based word indices), ``n_words``,
    ``kept_text`` (the remaining words with their trailing whitespace; empty for a null text) and
    ``n_removed``. Increasing ``passes`` reduces peak disk usage without changing the result.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    spans = scratch.save_result(_find_repeated_spans, docs, text, width, passes)
    joined_df = join_on_digest(
        docs, text, bind_to_session(spans.frame, docs.sparkSession)
    )
    joined_df = joined_df.withColumn("removed_spans", array_or_empty("removed_spans"))
    dedup_expr = map_values(
        struct(text_bytes(text).alias("bytes"), "removed_spans"),
        _remove_word_spans,
        "struct<n_words: bigint, kept_text: string>",
    )
    return with_struct_fields(joined_df, dedup_expr).withColumn(
        "n_removed", total_span_length("removed_spans")
    )


def _find_repeated_spans(
    docs: DataFrame, text: str, width: int, passes: int
) -> DataFrame:
    texts = save_texts(distinct_texts(docs, text))
    repeated_df = find_repeated_occurrences(
        texts.narrowed(texts.frame.drop("digest")),
        partial(_hash_windows, width=width),
        {"text_id": "bigint", "start": "int"},
        lambda locations_df: locations_df.groupBy("text_id").agg(
            sort_array(collect_list("start")).alias("starts")
        ),
        passes,
    )
    starts = sort_array(flatten(collect_list("starts")))
    spans_df = repeated_df.groupBy("text_id").agg(
        let(starts, partial(_merge, width=width)).alias("removed_spans")
    )
    return spans_df.join(texts.frame, "text_id").select("digest", "removed_spans")


def _hash_windows(block: pa.RecordBatch, width: int) -> Occurrences:
    hashed_words, word_counts = word_hashes(block["bytes"].to_pylist())
    window_counts = np.maximum(word_counts - width + 1, 0)
    valid_starts = concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
    return Occurrences(
        hashes=rolling_hashes(hashed_words, width)[valid_starts],
        routes=rolling_hashes(hashed_words, width, SECOND_BASE)[valid_starts],
        repeated=np.repeat(block["copies"].to_numpy() > 1, window_counts),
        places={
            "text_id": np.repeat(block["text_id"].to_numpy(), window_counts),
            "start": concat_ranges(np.zeros_like(window_counts), window_counts).astype(
                np.int32
            ),
        },
    )


def _merge(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals, given their sorted start positions."""
    first_starts = F.filter(
        starts, lambda start, i: coalesce(start - get(starts, i - 1) > width, lit(True))
    )
    last_starts = F.filter(
        starts, lambda start, i: coalesce(get(starts, i + 1) - start > width, lit(True))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first.alias("start"), (last + width).alias("end")),
    )


def _remove_word_spans(row: dict) -> tuple[int, str]:
    text, spans = row["bytes"], row["removed_spans"]
    if not spans:
        return len(text.split()), text.decode(errors="replace")
    words = WORD_AND_SPACE.findall(text)
    parts = [text[: len(text) - len(text.lstrip())]]
    prev_end = 0
    for span in spans:
        parts += words[prev_end : span["start"]]
        prev_end = span["end"]
    return len(words), b"".join(parts + words[prev_end:]).decode(errors="replace")
