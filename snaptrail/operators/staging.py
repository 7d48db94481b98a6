"""Stage raw rows with typed columns, quality flags and fingerprints, without dropping or shuffling any."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from snaptrail.feed import Feed
from snaptrail.functions.evaluation import prevent_inlining
from snaptrail.functions.hashing import fingerprint
from snaptrail.functions.measures import counts


def clean(raw: DataFrame, feed: Feed) -> DataFrame:
    """Replace the source columns with cleaned business columns; other columns pass through."""
    source_columns = {field.source for field in feed.fields}
    passthrough = [name for name in raw.columns if name not in source_columns]
    return raw.select(
        *passthrough,
        *[field.clean(col(field.source)).alias(field.name) for field in feed.fields],
    )


def with_quality_flags(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Add a non-null boolean flag for each of the feed's data quality rules."""
    return cleaned.withColumns(
        {f"flag_{name}": expr(f"({rule}) IS TRUE") for name, rule in feed.flags.items()}
    )


def key_fingerprint(feed: Feed, key: Sequence[str]) -> Column:
    """The fingerprint of a candidate key. Equal contents must share it, so only their columns serve."""
    if not key or not set(key) <= set(feed.values):
        raise ValueError(
            f"A candidate key must be chosen from {feed.values}, but got {list(key)}"
        )
    return fingerprint(key)


def with_fingerprints(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Add ``key_hash`` over the candidate key, and ``content_hash`` over that and all other values."""
    key_hash = fingerprint(feed.key)
    value_columns = feed.correctable
    for name in feed.identifying:
        key_hash = when(col(name).isNotNull(), fingerprint([name])).otherwise(key_hash)
        value_columns = feed.values
    return cleaned.withColumn("key_hash", key_hash).withColumn(
        "content_hash", fingerprint(["key_hash", *value_columns])
    )


def with_flags_and_fingerprints(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Add or recompute the quality flags and fingerprints."""
    return with_fingerprints(with_quality_flags(cleaned, feed), feed)


def stage(raw: DataFrame, feed: Feed) -> DataFrame:
    """Clean, flag and fingerprint every raw row. Supports streaming DataFrames."""
    return with_flags_and_fingerprints(clean(raw, feed), feed)


def count_flags(flagged: DataFrame, feed: Feed) -> DataFrame:
    """Count total rows and rows with each quality flag, per snapshot. Supports streaming DataFrames."""
    flag_counts = counts(**dict(zip(feed.flags, feed.flag_columns)))
    return flagged.groupBy("snapshot_id").agg(
        expr("count(*) AS row_count"), *flag_counts
    )


def find_flagged_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the unmodified raw rows that fail a quality rule, with the failed rule names in ``problems``."""
    cleaned = clean(raw.withColumn("_raw", struct(*raw.columns)), feed)
    flag_names_sql = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in feed.flags.items()
    )
    flagged = cleaned.withColumn(
        "problems", prevent_inlining(expr(f"concat_ws(',', {flag_names_sql})"))
    )
    return flagged.where("problems != ''").selectExpr(
        "_raw.*", "split(problems, ',') AS problems"
    )
