"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(value: Column) -> Column:
    """Wrap a value so that its expression is not inlined into downstream filters and lambdas.

    Predicate pushdown repeats the cleaning expression for every reference to a cleaned column,
    which can make a scan several times slower. A generator's output acts as a pushdown barrier.
    """
    return explode(array(value))
