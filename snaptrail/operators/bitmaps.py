"""Prefilter a large table before a join, so that only rows with a matching key are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snaptrail.operators.skew import broadcast_row_limit
from snaptrail.sources import scratch

# Each bitmap row covers 1024 consecutive integers, stored as 64-bit words.
RANGE_BITS = 10
WORDS_PER_BITMAP = 1 << (RANGE_BITS - 6)


def prefilter_by_bitmap(
    rows: DataFrame, join_keys: DataFrame, number: str, group: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose ``group`` and bigint ``number`` are not in ``join_keys``, without shuffling ``rows``.

    The keys are broadcast as a bitmap with one bit per key. If they are too numerous or too sparse
    to broadcast, all rows are returned, so the caller must still perform the join.
    """
    range_id = expr(f"shiftright({number}, {RANGE_BITS}) AS _range")
    word = f"int(shiftright({number}, 6) & {WORDS_PER_BITMAP - 1})"
    bit = f"int({number} & 63)"
    words = ", ".join(
        f"bit_or(IF({word} = {index}, shiftleft(1L, {bit}), 0L))"
        for index in range(WORDS_PER_BITMAP)
    )
    bitmap = scratch.save(
        join_keys.groupBy(*group, range_id).agg(expr(f"array({words}) AS _words"))
    )
    if bitmap.rows > broadcast_row_limit(rows.sparkSession):
        return rows
    joined = rows.select("*", range_id).join(
        broadcast(bitmap.frame), [*group, "_range"]
    )
    return joined.where(f"getbit(_words[{word}], {bit}) = 1").select(*rows.columns)
