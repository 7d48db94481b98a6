"""Profile delivered files with arbitrary schemas.

The inputs are the column metadata and data rows from :func:`snaptrail.sources.parquet_bytes.read_cells`.
``file`` lists the columns that identify a file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    map_keys,
    posexplode,
    try_element_at,
    when,
)

from snaptrail.functions.cleaning import is_finite
from snaptrail.functions.measures import sum_expressions
from snaptrail.operators.skew import skew_safe_join
from snaptrail.sources.parquet_bytes import NUMBER, TEXT, UNREADABLE


def compute_column_stats(
    columns: DataFrame, rows: DataFrame, file: Sequence[str]
) -> DataFrame:
    """Return each column's null count, distinct count and finite min/max, with its file's row and duplicate counts."""
    distinct_rows = rows.groupBy(*file, "cells").count()
    file_stats = distinct_rows.groupBy(*file).agg(
        *sum_expressions(row_count="count", duplicate_rows="count - 1")
    )
    numeric_value = col("cell").try_cast("double")
    finite_value = when(is_finite(numeric_value), numeric_value)
    column_stats = (
        distinct_rows.select(*file, "count", posexplode("cells").alias("index", "cell"))
        .groupBy(*file, expr("index + 1L AS position"), "cell")
        .agg(*sum_expressions(count="count"))
        .groupBy(*file, "position")
        .agg(
            *sum_expressions(null_count="IF(cell IS NULL, count, 0)"),
            count("cell").alias("distinct_count"),
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
        )
    )
    count_cols = ["row_count", "duplicate_rows", "null_count", "distinct_count"]
    return (
        columns.join(column_stats, [*file, "position"], "left")
        .join(file_stats, list(file), "left")
        .selectExpr(
            *columns.columns,
            *(
                f"IF(kind = '{UNREADABLE}', NULL, coalesce({name}, 0)) AS {name}"
                for name in count_cols
            ),
            *(
                f"IF(kind = '{NUMBER}', {name}, NULL) AS {name}"
                for name in ("min_number", "max_number")
            ),
        )
    )


def extract_known_columns(
    columns: DataFrame, rows: DataFrame, file: Sequence[str], dtypes: Mapping[str, str]
) -> DataFrame:
    """Extract the string and numeric columns in ``dtypes``, listing each file's compatible columns in ``suitable``.

    A column is compatible if its kind (text or number) matches, even if its exact type differs. The rest are null.
    """
    string_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    expected_kind = when(col("column_name").isin(string_cols), TEXT).when(
        col("column_name").isin(list(dtypes)), NUMBER
    )
    positions = (
        columns.where(col("kind") == expected_kind)
        .groupBy(*file, "column_name")
        .agg(F.min("position").cast("int").alias("position"))
        .groupBy(*file)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(column_name, position))) AS places"
            )
        )
    )
    value_cols = [
        try_element_at("cells", try_element_at("places", lit(name)))
        .try_cast(dtype)
        .alias(name)
        for name, dtype in dtypes.items()
    ]
    return skew_safe_join(rows, positions, file, "inner").select(
        *file, "row_no", map_keys("places").alias("suitable"), *value_cols
    )
