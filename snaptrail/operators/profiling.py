"""Profile raw snapshots without cleaning: values are untrimmed and case-sensitive.

These functions accept any table with ``snapshot_id`` and ``row_no``, and report metrics per snapshot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    regexp_replace,
    rlike,
    when,
)

from snaptrail.feed import Feed
from snaptrail.functions.cleaning import is_finite, overflows, parse_date
from snaptrail.functions.measures import counts, ratio_in_tenths, sum_expressions
from snaptrail.operators.skew import skew_safe_join, with_position, with_totals
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df

# The date formats that the source is known to use, and the fallback label for any other value.
DATE_SHAPES = {
    "yyyy-mm-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dd/mm/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}
OTHER_SHAPE = "otro"


def describe_columns(
    spark: SparkSession, schemas: Mapping[int | None, Sequence[tuple]]
) -> DataFrame:
    """Return each snapshot's column names and types as a DataFrame."""
    columns = [
        {
            "snapshot_id": snapshot_id,
            "position": position,
            "column_name": name,
            "data_type": type_,
        }
        for snapshot_id, schema in schemas.items()
        for position, (name, type_) in enumerate(schema, start=1)
    ]
    types = {
        "snapshot_id": "bigint",
        "position": "bigint",
        "column_name": "string",
        "data_type": "string",
    }
    return create_literal_df(spark, types, columns)


def preview(rows: DataFrame, count: int = 5) -> DataFrame:
    """Return the first rows of each snapshot. Spark applies the limit in every task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("snapshot_id").orderBy("row_no")
    )
    return (
        rows.withColumn("_place", row_number).where(f"_place <= {count}").drop("_place")
    )


def profile_volume(
    rows: DataFrame, columns: Sequence[str], candidate_key: str
) -> DataFrame:
    """Count rows and duplicates on ``columns``, and measure the uniqueness of ``candidate_key``."""
    per_value = (
        rows.groupBy("snapshot_id", *columns)
        .agg(expr("count(*) AS _copies"))
        .groupBy("snapshot_id", candidate_key)
        .agg(*sum_expressions(_rows="_copies", _repeats="_copies - 1"))
    )
    return per_value.groupBy("snapshot_id").agg(
        expr("sum(_rows) AS row_count"),
        expr(f"count(`{candidate_key}`) AS distinct_values"),
        expr(f"sum(_rows) = count(`{candidate_key}`) AS is_unique"),
        expr("sum(_repeats) AS duplicate_rows"),
        expr("min(_rows) AS min_per_value"),
        ratio_in_tenths("sum(_rows)", "count(*)").alias("mean_per_value"),
        expr("max(_rows) AS max_per_value"),
    )


def compute_base_stats(
    rows: DataFrame,
    text_columns: Sequence[str] = (),
    number: str | None = None,
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Count rows per ``value`` of each text column, in one aggregation shared by the next five profiles.

    Rows for the first text column are flagged ``leading``. They also aggregate the double column
    ``number``, and are grouped by ``nulls``, a bitmask with one bit per ``nullable`` column.
    """
    if len(nullable) > 63:
        raise ValueError("Nulls are counted in at most 63 columns at a time")
    null_mask = " + ".join(
        [
            "0L",
            *(
                f"IF(`{name}` IS NULL, {1 << bit}L, 0L)"
                for bit, name in enumerate(nullable)
            ),
        ]
    )
    first, *others = [f"'{name}', `{name}`" for name in text_columns] or [
        "string(NULL), string(NULL)"
    ]
    entries = [
        f"{first}, true, {null_mask}, double({f'`{number}`' if number else 'NULL'})"
    ]
    entries += [f"{entry}, false, 0L, double(NULL)" for entry in others]
    stack_sql = f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, value, leading, nulls, given)"
    # A decimal sum does not depend on row order. Fall back to doubles only for values too large
    # for the decimal type, scaled down so that their sum cannot overflow.
    totals = sum_expressions(
        exact_sum="try_cast(number AS decimal(26,10))", scaled_sum="number / pow(2, 64)"
    )
    sign_counts = counts(
        positives="number > 0",
        negatives="number < 0",
        zeros="number = 0",
        non_finite="non_finite",
    )
    return (
        _with_finite_number(rows.selectExpr("snapshot_id", stack_sql), "given")
        .groupBy("snapshot_id", "column_name", "value", "leading", "nulls")
        .agg(
            *counts(row_count="true"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            *totals,
            *sign_counts,
        )
    )


def null_counts(base_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and the null count for each nullable column in the base stats."""
    null_sums = sum_expressions(
        **{
            name: f"getbit(nulls, {bit}) * row_count"
            for bit, name in enumerate(columns)
        }
    )
    return (
        base_stats.where("leading")
        .groupBy("snapshot_id")
        .agg(*sum_expressions(row_count="row_count"), *null_sums)
    )


def value_counts(base_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the values of the given text columns by frequency, quoting them to make padding visible."""
    values = (
        base_stats.where(col("column_name").isin(list(columns)))
        .groupBy(
            "snapshot_id",
            "column_name",
            expr("""concat('"', value, '"') AS quoted_value"""),
        )
        .agg(*sum_expressions(row_count="row_count"))
    )
    order = [desc("row_count"), asc_nulls_last("quoted_value")]
    return with_position(scratch.save(values), ["snapshot_id", "column_name"], order)


def count_text_patterns(
    base_stats: DataFrame, column: str, shapes: Mapping[str, str], name: str
) -> DataFrame:
    """Count a column's values by the first pattern they match, with the minimum value as an example."""
    matches = [
        when(rlike("value", lit(pattern)), label) for label, pattern in shapes.items()
    ]
    return (
        base_stats.where(col("column_name") == column)
        .groupBy("snapshot_id", coalesce(*matches, lit(OTHER_SHAPE)).alias(name))
        .agg(*sum_expressions(row_count="row_count"), F.min("value").alias("example"))
    )


def number_profile(base_stats: DataFrame, name: str) -> DataFrame:
    """Return the numeric column's range, mean and sign counts. NaN and infinities are only counted."""
    finite_count = "sum(positives + negatives + zeros)"
    exact_mean = f"round(CAST(sum(exact_sum) AS decimal(36,10)) / {finite_count}, 2)"
    approx_mean = f"round(sum(scaled_sum) / {finite_count} * pow(2, 64), 2)"
    return (
        base_stats.where("leading")
        .groupBy("snapshot_id")
        .agg(
            expr(f"min(low) AS min_{name}"),
            expr(f"max(high) AS max_{name}"),
            expr(
                f"IF(max(greatest(-low, high)) < 1e16, double({exact_mean}), {approx_mean}) AS mean_{name}"
            ),
            *sum_expressions(
                negatives="negatives", zeros="zeros", non_finite="non_finite"
            ),
        )
    )


def count_signs_by(base_stats: DataFrame, by: str) -> DataFrame:
    """Count the numeric column's signs per value of the leading column ``by``, to reveal a sign convention."""
    sign_counts = sum_expressions(
        positives="positives",
        negatives="negatives",
        zeros="zeros",
        nulls="row_count - positives - negatives - zeros - non_finite",
        non_finite="non_finite",
    )
    values = (
        base_stats.where("leading")
        .groupBy("snapshot_id", col("value").alias(by))
        .agg(*sign_counts)
    )
    return with_position(scratch.save(values), ["snapshot_id"], [asc_nulls_last(by)])


def drill_down(rows: DataFrame, column: str, order_by: str) -> DataFrame:
    """Return all rows that match their snapshot's first row on ``column``, numbered by ``order_by``."""
    first_values = rows.groupBy("snapshot_id").agg(
        min_by(column, "row_no").alias(column)
    )
    matching = skew_safe_join(
        rows, first_values, ["snapshot_id", column], "inner"
    ).select(*rows.columns)
    return with_position(
        scratch.save(matching), ["snapshot_id"], [asc_nulls_last(order_by), "row_no"]
    )


def spelling_variants(raw: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """List each raw spelling across all snapshots with its normalized value."""
    normalized = [
        when(
            expr(f"column_name = '{name}'"),
            feed.field_from(name).clean(col("raw_value")),
        )
        for name in columns
    ]
    spellings = (
        raw.unpivot("snapshot_id", list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            coalesce(*normalized).alias("standard_value"),
            expr("count(*) AS row_count"),
            expr("min(snapshot_id) AS first_snapshot_id"),
        )
    )
    return with_totals(
        scratch.save(spellings),
        ["column_name", "standard_value"],
        spellings=F.count("*"),
    )


def date_order_evidence(rows: DataFrame, column: str) -> DataFrame:
    """Count slash-separated dates by whether they parse as day-first, month-first or both."""
    date_pattern = r"\A *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *\z"
    # Dates have low cardinality, so aggregate first and parse each distinct string once.
    date_counts = rows.groupBy(
        "snapshot_id", when(rlike(column, lit(date_pattern)), col(column)).alias("text")
    ).count()
    parsed = date_counts.withColumns(
        {
            "day_first": parse_date(col("text")),
            "month_first": parse_date(regexp_replace("text", date_pattern, "$2/$1/$3")),
        }
    )
    conditions = {
        "slash_dates": "text IS NOT NULL",
        "day_first_only": "day_first IS NOT NULL AND month_first IS NULL",
        "month_first_only": "day_first IS NULL AND month_first IS NOT NULL",
        "same_either_way": "day_first = month_first",
        "order_matters": "day_first != month_first",
        "impossible": "text IS NOT NULL AND day_first IS NULL AND month_first IS NULL",
    }
    return parsed.groupBy("snapshot_id").agg(
        *sum_expressions(
            **{
                name: f"IF({condition}, count, 0)"
                for name, condition in conditions.items()
            }
        )
    )


def check_money_precision(rows: DataFrame, column: str) -> DataFrame:
    """Check whether a double column can be cast losslessly to the two-decimal money type."""
    return (
        _with_finite_number(rows, column)
        .groupBy("snapshot_id")
        .agg(
            expr("count(number) AS finite_amounts"),
            *counts(
                too_precise="round(number, 2) != number",
                rounded_to_zero="number != 0 AND abs(number) < 0.005D",
            ),
            count_if(overflows(col("number"))).alias("too_large"),
        )
        .selectExpr("*", "too_precise = 0 AND too_large = 0 AS passed")
    )


def _with_finite_number(rows: DataFrame, column: str) -> DataFrame:
    value = col(column)
    finite = is_finite(value)
    return rows.withColumns({"number": when(finite, value), "non_finite": ~finite})
