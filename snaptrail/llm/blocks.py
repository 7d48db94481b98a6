"""Apply Python functions to Arrow batches in size-bounded blocks, independent of the session's batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_SIZE = 4 << 20


def block_bounds(values: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Return the (offset, length) of each block of ``values``.

    A block holds the values that start within the same range of ``limit`` bytes or elements.
    Structs are sized by their first field.
    """
    sized_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sized_values.type)
        else pc.binary_length
    )
    sizes = length_fn(sized_values).fill_null(0).to_numpy().astype(np.int64)
    _, offsets, lengths = np.unique(
        (np.cumsum(sizes) - sizes) // limit, return_index=True, return_counts=True
    )
    return zip(offsets.tolist(), lengths.tolist())


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in block_bounds(batch[column], limit):
            yield batch.slice(*bounds)


def map_blocks(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = BLOCK_SIZE,
) -> Column:
    """Apply ``func`` to blocks of ``values`` in an Arrow UDF. It must return one result per input value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for bounds in block_bounds(batch, limit):
                yield func(batch.slice(*bounds))
                # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it for each reference.
    return arrow_udf(process_batches, return_type).asNondeterministic()(values)


def map_values(values: Column, func: Callable, return_type: str) -> Column:
    """Apply ``func`` to each value of a column in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_blocks(
        values,
        lambda block: pa.array(list(map(func, block.to_pylist())), arrow_type),
        return_type,
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, with the total size as the last element."""
    return np.cumsum([0, *sizes], dtype=np.int64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )
