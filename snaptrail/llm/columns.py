"""Text column expressions and helpers for adding result columns to documents of any schema."""

import string
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    translate,
    unhex,
    when,
)


def _build_negated_class_pattern(characters: Iterable[str]) -> str:
    """Build a negated class listing each character, which Java matches several times faster than ranges."""
    return "[^" + "".join(f"\\x{ord(character):02X}" for character in characters) + "]+"


WHITESPACE_WORD_PATTERN = _build_negated_class_pattern(string.whitespace)
# Matches a run of ASCII alphanumeric or non-ASCII characters.
NORMALIZED_WORD_PATTERN = _build_negated_class_pattern(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def text_digest(column: str) -> Column:
    """Return the text's SHA-256 digest. Unlike an id, it is never null or shared by different texts."""
    return unhex(sha2(text_bytes(column), 256))


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WHITESPACE_WORD_PATTERN), 0)


def normalized_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z and dropping ASCII punctuation."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(NORMALIZED_WORD_PATTERN),
        0,
    )


def count_normalized_words(text: Column) -> Column:
    """Count the words that :func:`normalized_words` would return, skipping the lowercasing step."""
    return regexp_count(text, lit(NORMALIZED_WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty if ``stop`` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(F.array())


def slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return ``array[start:end]`` for ``start < end``. In a lambda, ``slice`` would copy the whole array first."""
    return transform(
        sequence(start, least(end, size(array)) - 1), lambda i: get(array, i)
    )


def array_or_empty(array: str | Column) -> Column:
    return coalesce(array, F.array())


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex.translate(str.maketrans(string.digits, 'ghijklmnop'))}"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = temp_column_name()
    return _flatten_struct(docs.withColumn(struct_col, struct), struct_col)


def join_on_digest(
    docs: DataFrame, text: str, results: DataFrame, **metrics: Column
) -> DataFrame:
    """Left join ``results`` onto ``docs`` by text digest. ``results`` must have at most one row per ``digest``.

    Text ``metrics`` are computed before the join, so the text is shuffled only if the caller
    selects it. Pass a materialized table so that Spark can broadcast it if small, or else split
    partitions skewed by heavily duplicated texts, which it cannot do directly after an aggregation.
    """
    join_key = temp_column_name()
    struct_col = temp_column_name()
    lookup = results.select(
        col("digest").alias(join_key),
        F.struct(*results.drop("digest").columns).alias(struct_col),
    )
    return _flatten_struct(
        docs.withColumns({join_key: text_digest(text), **metrics})
        .join(lookup, join_key, "left")
        .drop(join_key),
        struct_col,
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
