"""Pair the old and new rows of a bounded list by closest amount, within a single task.

Greedily taking the closest pair is equivalent to pairing mutual nearest neighbors in any order.
These are found with the nearest-neighbor chain algorithm.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Entry(NamedTuple):
    """A row to pair. A ``pinned`` row takes part in the neighbor search but is never paired here."""

    cents: int
    row_no: int
    is_old: bool
    pinned: bool = False


def closest_pairs(entries: Column) -> Column:
    """Pair an array of :class:`Entry` structs into arrays of [old row number, new row number, gap in cents]."""

    def pair_batch(entry_lists: pa.Array) -> pa.Array:
        all_entries = map(
            Entry, *(field.to_pylist() for field in entry_lists.flatten().flatten())
        )
        pairs = [
            list(pair_entries(islice(all_entries, size)))
            for size in entry_lists.value_lengths().to_pylist()
        ]
        return pa.array(pairs, pa.list_(pa.list_(pa.int64())))

    return arrow_udf(pair_batch, "array<array<bigint>>")(entries)


def pair_entries(entries: Iterable[Entry]) -> Iterator[tuple[int, int, int]]:
    """Yield the pairs that do not depend on how pinned rows are resolved. Break ties by lowest row number."""
    sorted_entries = sorted(entries)
    sides = {
        is_old: _UnpairedRows(
            [entry for entry in sorted_entries if entry.is_old == is_old]
        )
        for is_old in (True, False)
    }
    deferred = {entry for entry in sorted_entries if entry.pinned}
    for start_bucket in sides[True].piles:
        chain = []
        while chain or (start_bucket and start_bucket[-1] not in deferred):
            chain = chain or [start_bucket]
            current = chain[-1][-1]
            nearest = sides[not current.is_old].nearest(current.cents)
            if nearest is None:
                return
            if nearest[-1] in deferred:
                deferred.update(bucket[-1] for bucket in chain)
                chain = []
            elif len(chain) > 1 and nearest is chain[-2]:
                first = chain.pop().pop()
                second = chain.pop().pop()
                old, new = (first, second) if first.is_old else (second, first)
                yield old.row_no, new.row_no, abs(old.cents - new.cents)
            else:
                chain.append(nearest)


class _UnpairedRows:
    """One side's unpaired rows, bucketed by amount. Each bucket is a stack with the lowest row number on top."""

    def __init__(self, sorted_entries: list[Entry]):
        self.piles = [
            list(bucket)[::-1]
            for _, bucket in groupby(sorted_entries, key=lambda entry: entry.cents)
        ]
        self._amounts = [bucket[-1].cents for bucket in self.piles]
        self._shortcuts: dict[int, dict[int, int]] = {-1: {}, 1: {}}

    def nearest(self, cents: int) -> list[Entry] | None:
        index = bisect_left(self._amounts, cents)
        buckets = filter(
            None, (self._first_filled(index - 1, -1), self._first_filled(index, 1))
        )
        return min(
            buckets,
            key=lambda bucket: (abs(bucket[-1].cents - cents), bucket[-1].row_no),
            default=None,
        )

    def _first_filled(self, index: int, step: int) -> list[Entry] | None:
        """Find the first non-empty bucket in direction ``step``, using path compression to speed up later scans."""
        skip_pointers, visited = self._shortcuts[step], []
        while 0 <= index < len(self.piles) and not self.piles[index]:
            visited.append(index)
            index = skip_pointers.get(index, index + step)
        for empty_index in visited:
            skip_pointers[empty_index] = index
        return self.piles[index] if 0 <= index < len(self.piles) else None
