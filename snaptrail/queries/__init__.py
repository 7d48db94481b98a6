"""Predefined queries. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL.
The tests compare their results.
"""
