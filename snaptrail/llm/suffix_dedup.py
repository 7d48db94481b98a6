"""Remove repeated byte substrings from the corpus using suffix arrays.

Suffixes that share their first ``length`` bytes are adjacent in a suffix array, and only those need
to be co-located. Each suffix is therefore partitioned by its *anchor* (minimizer), the short
substring with the lowest hash among those bytes. Consecutive suffixes usually share an anchor and
are shuffled together as one *piece* of text. Each task sorts the suffixes of its pieces blockwise
and compares adjacent ones byte by byte. Hashes only determine partitioning, so the result is exact.

A passage shared by many documents would skew its anchor's shard. To limit this, anchors that are
frequent in a sample get the lowest priority, and identical pieces are deduplicated within each block
before the shuffle. An anchor group that is still too large is deferred to the next round, which
splits its pieces again using longer anchors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, substring

from snaptrail.llm.blocks import (
    iter_blocks,
    sizes_to_offsets,
    map_values,
    concat_ranges,
    run_starts,
)
from snaptrail.llm.columns import text_bytes, array_or_empty, join_on_digest
from snaptrail.llm.corpus import (
    total_span_length,
    distinct_texts,
    merge_spans,
    estimate_partition_count,
    save_texts,
)
from snaptrail.llm.rolling import rolling_hashes
from snaptrail.llm.suffix_sort import SuffixSorter
from snaptrail.session import bind_to_session
from snaptrail.sources import scratch

MIN_REPEAT_LENGTH = 8
SEGMENT_BYTES = 32 << 10
# Small enough to sort within the CPU cache. An anchor group may fill a few shards before it is deferred.
SHARD_BYTES = 256 << 10
SHARDS_PER_ANCHOR = 4
ANCHOR_SAMPLE_BYTES = 4 << 20
COMMON_ANCHOR_THRESHOLD = 6
ANCHOR_CELL_BITS = 20
BATCH_ROWS = 8192

PIECE_TYPES = (
    "text_id bigint, start int, end int, anchor bigint, repeated boolean, bytes binary"
)
PIECE_ARROW_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int32(),
    pa.int64(),
    pa.bool_(),
    pa.binary(),
)


class Piece(NamedTuple):
    """The byte range ``[start, end)`` of a text, representing every ``length``-byte substring in it."""

    text_id: int
    start: int
    end: int
    anchor: int
    # True if all of those substrings are known to be duplicates.
    repeated: bool
    # None once the range is confirmed as a duplicate and its payload is no longer needed.
    bytes: bytes | None

    def settled(self) -> "Piece":
        return Piece(
            self.text_id, self.start, self.end, self.text_id + self.start, True, None
        )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    text: str = "text",
    passes: int = 2,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Substrings never cross document boundaries. Occurrences may be in the same document and may
    overlap. All occurrences are removed, so a duplicated document is emptied unless it is shorter
    than ``length``. Matches are found in the original input and are not recomputed after removal.

    Adds ``removed_spans`` (maximal half-open byte intervals), ``n_bytes``, ``n_removed`` and
    ``kept_bytes``, which is binary because a span may end mid-character, and is empty for null text.
    Raising ``passes`` reduces peak disk usage and lowering ``shard_bytes`` reduces task memory;
    neither changes the result.
    """
    if length < MIN_REPEAT_LENGTH or passes < 1:
        raise ValueError(f"At least {MIN_REPEAT_LENGTH} bytes and one pass are needed")
    spans = scratch.save_result(
        _find_repeated_spans, docs, text, length, passes, shard_bytes
    )
    joined_df = join_on_digest(
        docs, text, bind_to_session(spans.frame, docs.sparkSession)
    )
    return joined_df.withColumn(
        "removed_spans", array_or_empty("removed_spans")
    ).withColumns(
        {
            "n_bytes": F.length(text_bytes(text)).cast("long"),
            "n_removed": total_span_length("removed_spans"),
            "kept_bytes": map_values(
                struct(text_bytes(text).alias("bytes"), "removed_spans"),
                _remove_byte_spans,
                "binary",
            ),
        }
    )


def _find_repeated_spans(
    docs: DataFrame, text: str, length: int, passes: int, shard_bytes: int
) -> DataFrame:
    texts = save_texts(
        distinct_texts(docs.where(F.length(text_bytes(text)) >= length), text)
    )
    pending_df = texts.frame.selectExpr(
        "text_id",
        "0 AS start",
        "length(bytes) AS end",
        "0L AS anchor",
        "copies > 1 AS repeated",
        "bytes",
    )
    pending_bytes = texts.measured["size"]
    span_dfs = []
    # In the last round the anchor is the whole substring, so pieces with the same anchor have matching content.
    for width in (length // 8, length // 2, length):
        common = _find_common_anchors(pending_df, pending_bytes, width)
        # A piece holds about (length - width + 2) / 2 suffixes, plus length - 1 bytes of overlap.
        shuffle_bytes = pending_bytes * (1 + 2 * (length - 1) / (length - width + 2))
        max_anchor_bytes = (
            SHARDS_PER_ANCHOR * shard_bytes if width < length else math.inf
        )
        sort_fn = partial(
            _sort_shards,
            length=length,
            limit=shard_bytes,
            largest_anchor=max_anchor_bytes,
        )
        pass_results = []
        for pass_idx in range(passes):
            split_fn = partial(
                _split_blocks,
                length=length,
                width=width,
                common=common,
                passes=passes,
                number=pass_idx,
            )
            pieces_df = pending_df.mapInArrow(split_fn, PIECE_TYPES)
            shards_df = pieces_df.repartition(
                estimate_partition_count(
                    pending_df.sparkSession, shuffle_bytes / passes
                ),
                "anchor",
            )
            pass_results.append(
                save_texts(
                    shards_df.sortWithinPartitions("anchor").mapInArrow(
                        sort_fn, PIECE_TYPES
                    )
                )
            )
        round_df = reduce(DataFrame.union, [saved.frame for saved in pass_results])
        span_dfs.append(
            round_df.where("bytes IS NULL").select("text_id", "start", "end")
        )
        pending_df = round_df.where("bytes IS NOT NULL")
        pending_bytes = sum(saved.measured["size"] for saved in pass_results)
        if not pending_bytes:
            break
    spans_df = merge_spans(reduce(DataFrame.union, span_dfs), "text_id")
    return spans_df.join(texts.frame, "text_id").selectExpr(
        "digest", "spans AS removed_spans"
    )


def _find_common_anchors(pieces_df: DataFrame, size: int, width: int) -> np.ndarray:
    """Return the hash cells of the anchors that are frequent in a bounded sample of the pieces.

    The number of cells is fixed. They are only used to reduce skew and do not affect the result.
    """

    def find_frequent_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "bytes", ANCHOR_SAMPLE_BYTES):
            hashes = np.concatenate(
                [_anchor_hashes(text, width) for text in block["bytes"].to_pylist()]
            )
            hashes.sort()
            frequent = hashes[COMMON_ANCHOR_THRESHOLD - 1 :][
                hashes[COMMON_ANCHOR_THRESHOLD - 1 :]
                == hashes[: 1 - COMMON_ANCHOR_THRESHOLD]
            ]
            yield pa.record_batch({"cell": np.unique(_hashes_to_cells(frequent))})

    sample_df = pieces_df.sample(min(1.0, ANCHOR_SAMPLE_BYTES / max(size, 1)), seed=0)
    sample_df = sample_df.select(
        substring("bytes", 1, max(SEGMENT_BYTES, width)).alias("bytes")
    ).repartition(1)
    return (
        sample_df.mapInArrow(find_frequent_cells, "cell bigint")
        .distinct()
        .toArrow()["cell"]
        .to_numpy()
    )


def _anchor_hashes(text: bytes, width: int) -> np.ndarray:
    """Return a 62-bit rolling hash of each ``width``-byte substring."""
    return (rolling_hashes(np.frombuffer(text, np.uint8), width) >> np.uint64(2)).view(
        np.int64
    )


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 24) & ((1 << ANCHOR_CELL_BITS) - 1)


def _split_blocks(
    batches: Iterator[pa.RecordBatch],
    length: int,
    width: int,
    common: np.ndarray,
    passes: int,
    number: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into the pieces for pass ``number``, keeping one payload per distinct piece in each block."""
    is_common = np.zeros(1 << ANCHOR_CELL_BITS, bool)
    is_common[common] = True
    for block in iter_blocks(batches, "bytes"):
        by_content = defaultdict(list)
        for segments in _iter_segments(_read([block]), length):
            for piece in _split_segments(
                segments, length, width, is_common, passes, number
            ):
                by_content[piece.bytes].append(piece)
        deduplicated = [
            group[0]._replace(repeated=True) if group[1:] else group[0]
            for group in by_content.values()
        ]
        yield from _write(
            deduplicated
            + [piece.settled() for group in by_content.values() for piece in group[1:]]
        )


def _iter_segments(texts: Iterable[Piece], length: int) -> Iterator[list[Piece]]:
    """Yield batches of about SEGMENT_BYTES, splitting long texts with overlap to cover each substring exactly once."""
    segments, size = [], 0
    for text in texts:
        for start in range(0, len(text.bytes) - length + 1, SEGMENT_BYTES):
            chunk = text.bytes[start : start + SEGMENT_BYTES + length - 1]
            segments.append(
                text._replace(
                    start=text.start + start,
                    end=text.start + start + len(chunk),
                    bytes=chunk,
                )
            )
            if (size := size + len(chunk)) >= SEGMENT_BYTES:
                yield segments
                segments, size = [], 0
    if segments:
        yield segments


def _split_segments(
    segments: list[Piece],
    length: int,
    width: int,
    is_common: np.ndarray,
    passes: int,
    number: int,
) -> Iterator[Piece]:
    text = b"".join(segment.bytes for segment in segments)
    offsets = sizes_to_offsets(len(segment.bytes) for segment in segments)
    hashes = _anchor_hashes(text, width)
    hashes[np.flatnonzero(is_common.take(_hashes_to_cells(hashes)))] |= 1 << 62
    anchors = _sliding_minimum(hashes, length - width + 1)
    for boundary in offsets[1:-1].tolist():
        anchors[boundary - length + 1 : boundary] = -1

    starts = np.flatnonzero(run_starts(anchors))
    ends = np.append(starts[1:], len(anchors)) + length - 1
    in_pass = (anchors[starts] >= 0) & ((anchors[starts] >> 16) % passes == number)
    starts, ends = starts[in_pass], ends[in_pass]
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    for segment_id, offset, start, end, anchor in np.c_[
        segment_ids, offsets[segment_ids], starts, ends, anchors[starts]
    ].tolist():
        segment = segments[segment_id]
        shift = segment.start - offset
        yield Piece(
            segment.text_id,
            start + shift,
            end + shift,
            anchor,
            segment.repeated,
            text[start:end],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: int, limit: int, largest_anchor: float
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans and the pieces deferred to the next round. The input must be sorted by anchor."""

    def iter_results() -> Iterator[Piece]:
        shard, shard_size = [], 0
        for _, pieces in groupby(_read(batches), attrgetter("anchor")):
            distinct, group_size = {}, 0
            for piece in pieces:
                if piece.bytes is None:
                    yield piece
                elif piece.bytes in distinct:
                    distinct[piece.bytes] = distinct[piece.bytes]._replace(
                        repeated=True
                    )
                    yield piece.settled()
                elif group_size > largest_anchor:
                    yield piece
                else:
                    distinct[piece.bytes], group_size = piece, group_size + len(
                        piece.bytes
                    )
            if group_size > largest_anchor:
                yield from distinct.values()
                continue
            shard += distinct.values()
            if (shard_size := shard_size + group_size) >= limit:
                yield from _find_shard_repeats(shard, length)
                shard, shard_size = [], 0
        yield from _find_shard_repeats(shard, length)

    return _write(iter_results())


def _find_shard_repeats(shard: list[Piece], length: int) -> Iterator[Piece]:
    """Yield a shard's duplicate spans by comparing the first ``length`` bytes of adjacent sorted suffixes."""
    if not shard:
        return
    text = b"".join(piece.bytes for piece in shard)
    offsets = sizes_to_offsets(len(piece.bytes) for piece in shard)
    suffix_counts = np.diff(offsets) - length + 1
    known_repeated = np.array([piece.repeated for piece in shard])
    is_repeated = np.zeros(len(text), bool)
    is_repeated[
        concat_ranges(offsets[:-1][known_repeated], suffix_counts[known_repeated])
    ] = True

    substrings = sliding_window_view(np.frombuffer(text, np.uint8), length)
    for bucket in SuffixSorter(text).sorted_buckets(
        concat_ranges(offsets[:-1], suffix_counts)
    ):
        # Prefilter on the last byte, which rules out most adjacent pairs.
        candidates = np.flatnonzero(~run_starts(substrings[:, -1][bucket]))
        for chunk in np.array_split(
            candidates, 1 + len(candidates) * length // SHARD_BYTES
        ):
            matches = chunk[
                (substrings[bucket[chunk]] == substrings[bucket[chunk - 1]]).all(axis=1)
            ]
            is_repeated[bucket[matches]] = is_repeated[bucket[matches - 1]] = True

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    piece_ids = np.searchsorted(offsets, starts, "right") - 1
    for piece_id, start, end in np.c_[
        piece_ids, starts - offsets[piece_ids], ends - offsets[piece_ids] + length - 1
    ].tolist():
        piece = shard[piece_id]
        yield piece._replace(start=piece.start + start, end=piece.start + end).settled()


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from map(
            Piece,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
        )


def _write(pieces: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
    piece_iter = iter(pieces)
    while rows := list(islice(piece_iter, BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), PIECE_ARROW_TYPES)), names=Piece._fields
        )


def _remove_byte_spans(row: dict) -> bytes:
    boundaries = [
        0,
        *(
            offset
            for span in row["removed_spans"]
            for offset in (span["start"], span["end"])
        ),
        None,
    ]
    return b"".join(
        row["bytes"][start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
