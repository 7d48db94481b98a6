"""Compare Spark queries with their equivalent SQL on DuckDB, using the same input tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from tests.support import to_multiset, executed_plan


def queries_with_sql(*module_pairs):
    """Map query name to (function, SQL) for queries that have both, given (query module, SQL module) pairs."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for query_module, sql_module in module_pairs
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if hasattr(sql_module, name.upper())
    }


def run_queries_concurrently(spark, queries, folder):
    """Return a completed future of (columns, rows, plan) per query. Uses threads because small jobs mostly wait."""

    def run_query(query):
        result_df = query(spark, str(folder))
        return result_df.columns, to_multiset(result_df), executed_plan(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_matches_sql(future, sql, folder):
    columns, rows, plan = future.result()
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        expected = connection.sql(sql)
        assert columns == expected.columns
        assert rows == to_multiset(expected.fetchall())
    assert (
        "CartesianProduct" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
