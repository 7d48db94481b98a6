"""Measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from snaptrail.movements import INFLOW, OUTFLOW

TOTAL_TYPE = "decimal(38,2)"
FLOWS = {"inflow": INFLOW, "outflow": OUTFLOW}


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def counts(**conditions: str) -> list[Column]:
    """Build one aggregate per keyword, counting the rows that match its SQL condition."""
    return [
        expr(f"count(CASE WHEN {condition} THEN 1 END) AS `{name}`")
        for name, condition in conditions.items()
    ]


def sum_expressions(**expressions: str) -> list[Column]:
    """Build one aggregate per keyword, summing its SQL expression."""
    return [
        expr(f"sum({expression}) AS `{name}`")
        for name, expression in expressions.items()
    ]


def flow_totals() -> dict[str, Column]:
    """Build exact signed sums per direction, without netting. A total is null if it has no amounts."""
    return {
        f"{flow}_total": expr(
            f"CAST(sum(IF(direction = '{direction}', amount, NULL)) AS {TOTAL_TYPE})"
        )
        for flow, direction in FLOWS.items()
    }


def additive_flow_aggregates() -> dict[str, Column]:
    """Express :func:`flow_totals` as sums and counts that can be added and subtracted incrementally."""
    aggregates = {}
    for flow, direction in FLOWS.items():
        amount = f"IF(direction = '{direction}', amount, NULL)"
        aggregates[f"{flow}_sum"] = expr(f"coalesce(sum({amount}), 0)")
        aggregates[f"{flow}_amounts"] = expr(f"count({amount})")
    return aggregates


def finalize_flow_totals() -> dict[str, Column]:
    """Convert the columns from :func:`additive_flow_aggregates` to final totals."""
    return {
        f"{flow}_total": expr(f"IF({flow}_amounts > 0, {flow}_sum, NULL)").cast(
            TOTAL_TYPE
        )
        for flow in FLOWS
    }


def ratio_in_tenths(numerator: str, denominator: str) -> Column:
    """Divide two counts, rounding half up to one decimal place. Integer arithmetic keeps ties exact."""
    return expr(
        f"((20 * ({numerator}) + ({denominator})) DIV (2 * ({denominator}))) / 10"
    )
