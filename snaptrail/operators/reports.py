"""Reports on the current movements. Rows include a ``position`` because tables are unordered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from snaptrail.functions.measures import counts, flow_totals, ratio_in_tenths
from snaptrail.movements import NO_ENTITY
from snaptrail.operators.skew import Order, with_overall_position
from snaptrail.outcomes import CORRECTED, DELETIONS


def sign_by_direction(current: DataFrame) -> DataFrame:
    """Count negative, positive and zero amounts per direction. Null amounts are not counted."""
    sign_counts = counts(
        negatives="amount < 0", positives="amount > 0", zeros="amount = 0"
    )
    return with_overall_position(
        current.groupBy("direction").agg(*sign_counts), [asc_nulls_last("direction")]
    )


def volume_by_product(current: DataFrame) -> DataFrame:
    """Return the movement count, flow totals rounded to whole units and null amount count per product."""
    return _volume_by(current, "product", *counts(without_amount="amount IS NULL"))


def volume_by_fund(current: DataFrame) -> DataFrame:
    """Return the movement count and flow totals rounded to whole units per fund."""
    return _volume_by(current, "fund")


def entity_share(current: DataFrame) -> DataFrame:
    """Return each institution's movement count and percent of the total. Null entities get their own label."""
    ranked = with_overall_position(
        current.groupBy("entity").agg(_movement_count()),
        _order_by_movements_desc("entity"),
    )
    return ranked.withColumn("total", ranked.agg(F.sum("movements")).scalar()).select(
        "position",
        coalesce("entity", lit(NO_ENTITY)).alias("entity"),
        "movements",
        ratio_in_tenths("100 * movements", "total").alias("percent"),
    )


def latest_dates(current: DataFrame, limit: int = 10) -> DataFrame:
    """Count the movements on each of the latest business dates in the data."""
    return top_n(
        current.groupBy("movement_date").agg(_movement_count()),
        [desc_nulls_last("movement_date")],
        limit,
    )


def most_revised_clients(history: DataFrame, limit: int = 100) -> DataFrame:
    """Return the clients whose movements were corrected or deleted most often."""
    clients = (
        history.where("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            *counts(
                corrections=f"close_reason = '{CORRECTED}'",
                deletions=f"close_reason IN {DELETIONS}",
            ),
            expr("count(DISTINCT record_id) AS records"),
            *counts(current_movements="is_current"),
        )
    )
    revisions = expr("corrections + deletions")
    return top_n(clients.where(revisions > 0), [revisions.desc(), "client_id"], limit)


def top_n(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. The limit is applied before the window."""
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(limit).withColumn("position", position)


def _volume_by(current: DataFrame, column: str, *extra_aggregates: Column) -> DataFrame:
    rounded_totals = [
        F.round(total).cast("long").alias(name) for name, total in flow_totals().items()
    ]
    volumes = current.groupBy(column).agg(
        _movement_count(), *rounded_totals, *extra_aggregates
    )
    return with_overall_position(volumes, _order_by_movements_desc(column))


def _movement_count() -> Column:
    return expr("count(*) AS movements")


def _order_by_movements_desc(column: str) -> Order:
    return [desc("movements"), asc_nulls_last(column)]
