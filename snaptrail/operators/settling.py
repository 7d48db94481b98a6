"""Measure how long after insertion a record is still likely to be revised."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snaptrail.functions.measures import ratio_in_tenths, sum_expressions
from snaptrail.operators import timeline
from snaptrail.outcomes import INSERTIONS, CORRECTED


def revisions_by_age(history: DataFrame) -> DataFrame:
    """For each age in snapshots, count the records that reached it unrevised and those revised at that age.

    Records too recent to have reached an age are excluded from it (right-censored), so recent loads
    do not understate the revision rate. The data can be treated as final from the age at which
    ``percent_revised`` becomes negligible.
    """
    ids = timeline.history_snapshot_ids(history)
    ids_sql = timeline.to_sql_array(ids)
    observed_age = f"coalesce(array_position({ids_sql}, valid_to), {len(ids)}) - array_position({ids_sql}, valid_from)"
    was_corrected = f"IF(valid_to IS NULL, NULL, close_reason <=> '{CORRECTED}')"
    cohorts = (
        history.where(f"open_reason IN {INSERTIONS}")
        .groupBy(
            expr(f"{observed_age} AS watched"),
            expr(f"{was_corrected} AS was_corrected"),
        )
        .count()
    )
    metrics = sum_expressions(
        records="count",
        corrected="IF(age = watched AND was_corrected, count, 0)",
        deleted="IF(age = watched AND NOT was_corrected, count, 0)",
    )
    return (
        cohorts.where("watched > 0")
        .selectExpr("*", "explode(sequence(1L, watched)) AS age")
        .groupBy("age")
        .agg(*metrics)
        .withColumn(
            "percent_revised", ratio_in_tenths("100 * (corrected + deleted)", "records")
        )
    )
