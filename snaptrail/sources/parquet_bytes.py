"""Read Parquet files stored in a binary column.

Spark's reader only accepts paths, so each task decodes its own files with Arrow. A corrupt file never
fails the job: it gets a validation result like any other file.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.feed import to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "OK"
BAD_SCHEMA = "BAD_SCHEMA"
UNREADABLE = "UNREADABLE"
TEXT, NUMBER, OTHER = "TEXT", "NUMBER", "OTHER"
READ_ERRORS = (pa.ArrowException, OSError, UnicodeError)

VALIDATION_RESULT_TYPES = {
    "status": "string",
    "missing_columns": "array<string>",
    "mistyped_columns": "array<string>",
    "extra_columns": "array<string>",
    "row_count": "bigint",
}
COLUMN_TYPES = {
    "position": "bigint",
    "column_name": "string",
    "kind": "string",
    "column_type": "string",
}
IS_VALIDATION_RESULT = "row_no IS NULL"
BATCH_ROWS = 16_384


def validate_files(
    df: DataFrame, keep_cols: Sequence[str], expected_types: Mapping[str, str]
) -> DataFrame:
    """Validate each file's ``content``, returning one row per file with ``keep_cols`` and the result."""
    return _decode(df, keep_cols, expected_types, with_rows=False).select(
        *keep_cols, *VALIDATION_RESULT_TYPES
    )


def decode_files(
    df: DataFrame, keep_cols: Sequence[str], expected_types: Mapping[str, str]
) -> DataFrame:
    """Return each file's validation result and, if it is OK, its rows with a zero-based ``row_no``.

    One scan of the content produces both in one DataFrame. Filter on ``IS_VALIDATION_RESULT`` to separate them.
    """
    return _decode(df, keep_cols, expected_types, with_rows=True)


def read_cells(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Read files with arbitrary schemas into one DataFrame.

    Each file yields a metadata row per column, and a row per record with its ``row_no`` and its ``cells``
    as strings. A file that cannot be fully read yields a single row with position 0 and kind UNREADABLE.
    """
    types = {
        **dict(df.select(*keep_cols).dtypes),
        **COLUMN_TYPES,
        "row_no": "bigint",
        "cells": "array<string>",
    }
    schema = StructType.fromDDL(to_ddl(types))
    return df.select(*keep_cols, "content").mapInArrow(
        partial(_read_cells_partition, output=to_arrow_schema(schema)), schema
    )


def _decode(
    df: DataFrame,
    keep_cols: Sequence[str],
    expected_types: Mapping[str, str],
    with_rows: bool,
) -> DataFrame:
    metadata_types = dict(df.select(*keep_cols).dtypes)
    schema = StructType.fromDDL(
        to_ddl(
            {
                **metadata_types,
                **VALIDATION_RESULT_TYPES,
                "row_no": "bigint",
                **expected_types,
            }
        )
    )
    decode = partial(
        _decode_partition,
        output=to_arrow_schema(schema),
        columns=list(expected_types),
        with_rows=with_rows,
    )
    return df.select(*keep_cols, "content").mapInArrow(decode, schema)


def _decode_partition(
    batches: Iterator[pa.RecordBatch],
    output: pa.Schema,
    columns: list[str],
    with_rows: bool,
) -> Iterator[pa.RecordBatch]:
    expected_types = {name: output.field(name).type for name in columns}
    for batch in batches:
        results, buffer, buffered_rows = [], [], 0
        for metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            result, file_batches = _open_and_validate(
                content.as_buffer(), expected_types
            )
            results.append(metadata | result)
            if not with_rows or result["status"] != OK:
                continue
            for output_batch in _add_row_metadata(
                file_batches, metadata, columns, output
            ):
                # Buffer the output: most files are tiny, and every batch sent to the JVM has a fixed cost.
                buffer.append(output_batch)
                buffered_rows += len(output_batch)
                if buffered_rows >= BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        yield pa.concat_batches([*buffer, pa.RecordBatch.from_pylist(results, output)])


def _open_and_validate(
    content: pa.Buffer, expected_types: Mapping[str, pa.DataType]
) -> tuple[dict, Iterator[pa.RecordBatch]]:
    """Return a file's validation result and batches, reading the expected columns or, if it has none, all columns."""
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        schema = file.schema_arrow
        names = set(schema.names)
        row_count, batches = _verify_and_read_batches(
            file, sorted(names & expected_types.keys()) or None
        )
    except READ_ERRORS:
        return {"status": UNREADABLE}, iter(())

    missing = sorted(expected_types.keys() - names)
    mistyped = sorted(
        name
        for name in expected_types.keys() & names
        if not has_type(schema, name, expected_types[name])
    )
    result = {
        "status": BAD_SCHEMA if missing or mistyped else OK,
        "missing_columns": missing,
        "mistyped_columns": mistyped,
        "extra_columns": sorted(names - expected_types.keys()),
        "row_count": row_count,
    }
    return result, batches


def _verify_and_read_batches(
    file: pq.ParquetFile, columns: list[str] | None
) -> tuple[int, Iterator[pa.RecordBatch]]:
    """Fully decode the columns to detect corruption despite an intact footer, then return the row count and batches."""
    row_count, buffer = 0, []
    for batch in file.iter_batches(BATCH_ROWS, columns=columns, use_threads=False):
        batch.validate(full=True)
        row_count = row_count + len(batch)
        buffer = [batch]
    if row_count != file.metadata.num_rows:
        raise OSError("The file has fewer rows than its footer says")
    # A multi-batch file is decoded again rather than held in memory.
    is_buffered = row_count == sum(map(len, buffer))
    return row_count, (
        iter(buffer)
        if is_buffered
        else file.iter_batches(BATCH_ROWS, columns=columns, use_threads=False)
    )


def has_type(schema: pa.Schema, name: str, expected: pa.DataType) -> bool:
    """Return whether the column occurs exactly once and has the expected type, in any Arrow representation."""
    if schema.names.count(name) != 1:
        return False
    actual = _unwrap_dictionary_type(schema.field(name).type)
    types = (actual, expected)
    return (
        actual == expected
        or all(_classify_type(t) == TEXT for t in types)
        or all(map(pa.types.is_timestamp, types))
    )


def _unwrap_dictionary_type(type_: pa.DataType) -> pa.DataType:
    return type_.value_type if pa.types.is_dictionary(type_) else type_


def _classify_type(type_: pa.DataType) -> str:
    if type_ in (pa.string(), pa.large_string(), pa.string_view()):
        return TEXT
    return (
        NUMBER
        if pa.types.is_integer(type_)
        or pa.types.is_floating(type_)
        or pa.types.is_decimal(type_)
        else OTHER
    )


def _read_cells_partition(
    batches: Iterator[pa.RecordBatch], output: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def read_file(metadata: dict, content: pa.Buffer) -> Iterator[dict]:
        try:
            file = pq.ParquetFile(pa.BufferReader(content))
            fields, (_, file_batches) = list(
                file.schema_arrow
            ), _verify_and_read_batches(file, None)
        except READ_ERRORS:
            yield metadata | {"position": 0, "kind": UNREADABLE}
            return
        for position, field in enumerate(fields, start=1):
            type_ = _unwrap_dictionary_type(field.type)
            yield metadata | dict(
                zip(
                    COLUMN_TYPES,
                    (position, field.name, _classify_type(type_), str(type_)),
                )
            )
        rows = chain.from_iterable(
            zip(*map(_to_canonical_strings, file_batch.columns))
            for file_batch in file_batches
        )
        yield from (
            metadata | {"row_no": row_no, "cells": cells}
            for row_no, cells in enumerate(rows)
        )

    for batch in batches:
        contents = (content.as_buffer() for content in batch["content"])
        records = chain.from_iterable(
            map(read_file, batch.drop_columns("content").to_pylist(), contents)
        )
        while chunk := list(islice(records, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, output)


def _to_canonical_strings(column: pa.Array) -> list[str | None]:
    """Convert values to strings that are equal if and only if the values are, normalizing NaN and signed zero."""
    column = column.cast(_unwrap_dictionary_type(column.type))
    if "binary" in str(column.type).partition("<")[0]:
        return [None if value is None else value.hex() for value in column.to_pylist()]
    if pa.types.is_floating(column.type):
        column = pc.add(column.cast(pa.float64()), 0.0)
    try:
        return column.cast(pa.string()).to_pylist()
    except pa.ArrowException:
        # Arrow can pretty-print any value, even one that cannot be cast to string or represented in Python.
        limits = dict.fromkeys(
            ["window", "container_window", "element_size_limit"], 1 << 29
        )
        formatted = (
            column.slice(i, 1).to_string(skip_new_lines=True, **limits)
            for i in range(len(column))
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(formatted, column.is_valid().to_pylist())
        ]


def _add_row_metadata(
    batches: Iterator[pa.RecordBatch],
    metadata: dict,
    columns: list[str],
    output: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        size = len(batch)
        data = {name: batch[name] for name in columns} | {
            "row_no": pa.array(range(offset, offset + size), pa.int64())
        }
        arrays = [
            (
                data[field.name]
                if field.name in data
                else pa.repeat(pa.scalar(metadata.get(field.name), field.type), size)
            )
            for field in output
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=output)
        offset += size
