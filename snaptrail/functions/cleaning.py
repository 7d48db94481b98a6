"""Cleaning rules. Unambiguous values are standardized, and all others become null."""

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    raise_error,
    regexp_replace,
    reverse,
    split,
    trim,
    try_element_at,
    when,
)

# The two accepted date formats. Year 0000 is invalid, and \z rejects a trailing newline.
YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def normalize_text(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space, trim, and lowercase."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def parse_date(text: Column) -> Column:
    """Parse year-month-day or day/month/year. Return null for other formats and invalid dates."""
    text = trim(text)
    year_first = when(
        text.rlike(DAY_FIRST_DATE_PATTERN), array_join(reverse(split(text, "/")), "-")
    )
    return (
        when(text.contains("/"), year_first)
        .when(text.rlike(YEAR_FIRST_DATE_PATTERN), text)
        .try_cast("date")
    )


def map_synonyms(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Map trimmed, lowercased text to its canonical value, or null if it has no mapping."""
    return try_element_at(_map_literal(synonyms), lower(trim(text)))


def match_catalog(text: Column, names: Iterable[str]) -> Column:
    """Return the name that matches the text after normalizing case and whitespace, or null if none does."""
    catalog = _map_literal({name.lower(): name for name in names})
    # Most values match without the regular expression, which costs more than the lookup.
    return coalesce(
        try_element_at(catalog, lower(trim(text))),
        try_element_at(catalog, normalize_text(text)),
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def to_money(amount: Column, type_: str = "decimal(18,2)") -> Column:
    """Cast a double to a decimal, rounding half away from zero. Non-finite values become null.

    An amount that overflows the type fails the job, whether or not ANSI mode is on.
    """
    overflow_error = raise_error(
        concat(lit(f"Amount does not fit {type_}: "), amount.cast("string"))
    )
    return when(is_finite(amount), coalesce(amount.try_cast(type_), overflow_error))


def overflows(amount: Column, type_: str = "decimal(18,2)") -> Column:
    """Return whether :func:`to_money` would fail on this amount."""
    return is_finite(amount) & amount.try_cast(type_).isNull()


def _map_literal(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))
