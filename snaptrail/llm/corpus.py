"""Shared helpers for operators that compare each text with the rest of the corpus."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from snaptrail.llm.blocks import BLOCK_SIZE
from snaptrail.llm.columns import (
    normalized_words,
    text_bytes,
    text_digest,
    index_range,
    let,
    slice_array,
    text_or_empty,
)
from snaptrail.operators.skew import can_broadcast, shuffle_partitions
from snaptrail.session import with_settings
from snaptrail.sources import scratch

PARTITION_BYTES = 64 << 20
# Above this count, partition bookkeeping costs more than letting sorts spill to disk.
MAX_PARTITIONS = 100_000
SEGMENT_WORDS = 128

SPARK_CONF_OVERRIDES = {
    # Each step writes its result to shared storage, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Sending a batch to Python keeps several off-heap copies of it, and Python splits it into blocks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_SIZE),
}


def distinct_texts(docs: DataFrame, text: str, **aggregates: Column) -> DataFrame:
    """Return one row per distinct text with its UTF-8 ``bytes``, ``digest``, number of ``copies`` and ``text_id``.

    Duplicates are pre-aggregated before the shuffle, so they cause no skew. The result uses a
    separate session and must be materialized before its ids are used.
    """
    text_counts = docs.groupBy(text_bytes(text).alias("bytes")).agg(
        count("*").alias("copies"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    texts_with_ids = text_counts.withColumns(
        {"digest": text_digest("bytes"), "text_id": monotonically_increasing_id()}
    )
    return with_settings(texts_with_ids, SPARK_CONF_OVERRIDES)


def save_texts(texts: DataFrame, **metrics: Column) -> scratch.Saved:
    """Materialize ``texts``, recording the total length of its ``bytes`` column as the ``size`` metric."""
    return scratch.save(texts, size=expr("coalesce(sum(length(bytes)), 0)"), **metrics)


def estimate_partition_count(spark: SparkSession, size: float) -> int:
    """Estimate the partition count for a shuffle of ``size`` bytes, using the session setting as a minimum."""
    return max(
        shuffle_partitions(spark),
        min(math.ceil(size / PARTITION_BYTES), MAX_PARTITIONS),
    )


def broadcast_if_small(table: scratch.Saved) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if its measured size is small enough."""
    return broadcast(table.frame) if can_broadcast(table) else table.frame


def split_word_segments(docs: DataFrame, text: str, overlap: int) -> DataFrame:
    """Split each text's normalized words into overlapping segments: ``digest``, ``offset``, ``segment``.

    This lets per-word rows access neighbouring words in generated code without each row carrying
    the full word array of a long text.
    """

    def build_segments(words: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            segment_words = slice_array(words, offset, offset + SEGMENT_WORDS + overlap)
            return struct(offset.alias("offset"), segment_words.alias("segment"))

        return transform(index_range(F.size(words), SEGMENT_WORDS), build_segment)

    texts = docs.select(
        text_digest(text).alias("digest"), text_or_empty(text).alias("text")
    )
    return texts.select(
        "digest", inline(let(normalized_words(col("text")), build_segments))
    )


def explode_words(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per word, excluding the overlap, with the word index in ``at``."""
    return segments.selectExpr(
        "*", f"explode(sequence(0, least(size(segment), {SEGMENT_WORDS}) - 1)) AS at"
    )


def merge_spans(intervals: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``key``."""
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn(
            "span",
            count_if("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: str | Column) -> Column:
    """Sum the lengths of the spans in an array."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
