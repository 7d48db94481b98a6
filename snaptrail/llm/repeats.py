"""Count window hashes across the corpus and return all occurrences of duplicate windows.

There is roughly one window per word, so three optimizations limit the cost. Windows are shuffled as
arrays, with one row per text block and hash bucket. The hash space is split across multiple passes
to reduce peak disk usage. Each block also detects duplicates locally first to avoid skew, so a hot
key sends one entry per block to its bucket instead of one per occurrence.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, count, inline

from snaptrail.llm.blocks import iter_blocks, run_starts
from snaptrail.llm.corpus import estimate_partition_count
from snaptrail.sources import scratch

SHUFFLED_BYTES_PER_TEXT_BYTE = 2


class Occurrences(NamedTuple):
    """Window occurrences in a block of texts. Windows with the same bucket and hash are treated as equal."""

    hashes: np.ndarray
    # Partitioning hash that selects the pass and bucket. If independent of ``hashes``, the false
    # positive probability per window is bucket size / 2**64: below 1e-11 even for 100 TB.
    routes: np.ndarray
    # Mask of windows already known to be duplicates before counting.
    repeated: np.ndarray
    # Columns that identify each window's location.
    places: Mapping[str, np.ndarray]


def find_repeated_occurrences(
    texts: scratch.Saved,
    extract: Callable[[pa.RecordBatch], Occurrences],
    location_types: Mapping[str, str],
    summarize: Callable[[DataFrame], DataFrame],
    passes: int,
) -> DataFrame:
    """``summarize(places of repeated windows)`` for each pass, saved and put together."""
    if passes < 1:
        raise ValueError("At least one pass is needed")
    buckets = estimate_partition_count(
        texts.frame.sparkSession,
        texts.measured["size"] * SHUFFLED_BYTES_PER_TEXT_BYTE / passes,
    )
    column_types = {"hash": "bigint", "repeated": "boolean", **location_types}
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} array<{data_type}>" for name, data_type in column_types.items()),
        ]
    )

    def find_duplicates(number: int) -> DataFrame:
        pack = partial(
            _pack_occurrences,
            extract=extract,
            buckets=buckets,
            passes=passes,
            number=number,
        )
        return (
            texts.frame.mapInArrow(pack, schema)
            .repartitionById(buckets, "bucket")
            .select("bucket", inline(arrays_zip(*column_types)))
            .withColumn("seen", count("*").over(Window.partitionBy("hash", "bucket")))
            .where("repeated OR seen > 1")
            .select(*location_types)
        )

    return reduce(
        DataFrame.union,
        [
            scratch.save(summarize(find_duplicates(number))).frame
            for number in range(passes)
        ],
    )


def _pack_occurrences(
    batches: Iterator[pa.RecordBatch],
    extract: Callable,
    buckets: int,
    passes: int,
    number: int,
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "bytes"):
        occurrences = extract(block)
        bucket_keys, pass_ids = np.divmod(
            (occurrences.routes >> np.uint64(24)).astype(np.int64), passes
        )
        selected = np.flatnonzero(pass_ids == number)
        hashes = occurrences.hashes[selected]
        bucket_keys = bucket_keys[selected]
        repeated = occurrences.repeated[selected]

        hash_order = np.argsort(hashes, kind="stable")
        duplicate_indices = np.flatnonzero(
            ~(run_starts(hashes[hash_order]) | run_starts(bucket_keys[hash_order]))
        )
        repeated[hash_order[duplicate_indices]] = repeated[
            hash_order[duplicate_indices - 1]
        ] = True
        # Only the first occurrence in a block needs to be counted globally. Spread the rest evenly to avoid skew.
        bucket_keys[hash_order[duplicate_indices]] = hash_order[duplicate_indices] >> 6

        bucket_ids = (bucket_keys % buckets).astype(np.min_scalar_type(buckets))
        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(run_starts(bucket_ids[bucket_order]))
        offsets = pa.array(np.append(bucket_starts, len(bucket_order)), pa.int32())
        columns = {"hash": hashes.view(np.int64), "repeated": repeated}
        columns |= {
            name: values[selected] for name, values in occurrences.places.items()
        }
        packed = {
            name: pa.ListArray.from_arrays(offsets, values[bucket_order])
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_order[bucket_starts]].astype(np.int32),
                **packed,
            }
        )
