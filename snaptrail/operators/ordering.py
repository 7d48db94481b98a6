"""Sort wide rows by a narrow column, reading the other columns only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx
from pyspark.sql.types import IntegralType

from snaptrail.operators.skew import estimate_task_count

QUANTILES = 512
# Approximate memory size of a full row, relative to the row size assumed when sizing tasks.
ROW_SIZE_FACTOR = 2


def sort_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows, with the same result as ``rows.orderBy(*order)``.

    Spark decodes every column of every row to compute range partition bounds, and may do so twice
    after a filter. For a single integer sort key, this computes the bounds from that column alone.
    """
    sort_key = order[0]
    if len(order) > 1 or not isinstance(
        rows.select(sort_key).schema[0].dataType, IntegralType
    ):
        return rows.orderBy(*order)
    probabilities = ", ".join(f"{step / QUANTILES}D" for step in range(QUANTILES))
    row_count, quantiles = rows.agg(
        count("*"), percentile_approx(sort_key, expr(f"array({probabilities})"))
    ).first()
    num_partitions = max(
        estimate_task_count(rows.sparkSession, ROW_SIZE_FACTOR * row_count), 1
    )
    if quantiles is None or num_partitions > QUANTILES:
        return rows.orderBy(sort_key)
    bounds = [
        quantiles[partition * QUANTILES // num_partitions]
        for partition in range(1, num_partitions)
    ]
    return rows.repartitionById(
        num_partitions, expr(_range_index_sql(sort_key, bounds))
    ).sortWithinPartitions(sort_key)


def _range_index_sql(number: str, bounds: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the ascending bounds below column ``number``. Nulls map to 0."""
    if not bounds:
        return str(offset)
    middle = len(bounds) // 2
    upper_sql = _range_index_sql(number, bounds[middle + 1 :], offset + middle + 1)
    return f"IF(`{number}` > {bounds[middle]}L, {upper_sql}, {_range_index_sql(number, bounds[:middle], offset)})"
