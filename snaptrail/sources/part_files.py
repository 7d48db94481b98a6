"""UDFs that take the path of a file of any size and compute its digest or validate its Parquet footer."""

import hashlib
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from snaptrail.sources.parquet_bytes import has_type
from snaptrail.sources.task_files import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 4 << 20
NO_BYTES = hashlib.sha256().hexdigest()


def sha256(path: Column) -> Column:
    """Compute a file's SHA-256 hex digest, holding one block in memory at a time."""

    def compute_digests(paths: pa.Array) -> pa.Array:
        return pa.array(map(_digest, paths.to_pylist()), pa.string())

    return arrow_udf(compute_digests, "string").asNondeterministic()(path)


def footer(path: Column, expected_schema: pa.Schema) -> Column:
    """Return a Parquet file's row count as ``rows`` and any format or schema error as ``problem`` (null if valid)."""

    def read_footers(paths: pa.Array) -> pa.Array:
        results = [
            _read_footer(file_path, expected_schema) for file_path in paths.to_pylist()
        ]
        return pa.array(
            results, pa.struct({"rows": pa.int64(), "problem": pa.string()})
        )

    return arrow_udf(
        read_footers, "struct<rows: bigint, problem: string>"
    ).asNondeterministic()(path)


def _digest(path: str) -> str:
    digest = hashlib.sha256()
    with open_file(path) as file:
        while block := file.read(BLOCK_BYTES):
            digest.update(block)
    return digest.hexdigest()


def _read_footer(path: str, expected_schema: pa.Schema) -> tuple[int, str | None]:
    with open_file(path) as file:
        try:
            parquet_file = pq.ParquetFile(file)
        except pa.ArrowInvalid as error:
            return 0, f"not a Parquet file ({error})"
        schema = parquet_file.schema_arrow
    actual_types = dict(zip(schema.names, schema.types))
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.type}"
        for field in expected_schema
        if not has_type(schema, field.name, field.type)
    ]
    return parquet_file.metadata.num_rows, "; ".join(mismatches) or None
