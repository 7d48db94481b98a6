"""Approximate queries based on sketches and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from snaptrail.functions.hashing import short_fingerprint
from snaptrail.learning import correction_matcher, direction, revision_risk
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import sketches
from snaptrail.operators.staging import clean
from snaptrail.queries.common import new_output, read_current, read_raw
from snaptrail.sources.frames import read_table

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_raw(spark, data_dir), MOVEMENTS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clients, keys and row contents, per snapshot and cumulatively."""
    sketch_columns = {
        # Hash the client id because sketches ignore empty strings, which are valid ids here.
        "client": when(isnotnull("client_id"), short_fingerprint(["client_id"])),
        "key": short_fingerprint(MOVEMENTS.key),
        "content": short_fingerprint(MOVEMENTS.values),
    }
    return sketches.distinct_counts(_read_cleaned(spark, data_dir), sketch_columns)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per snapshot and product to monitor drift and outliers."""
    quantiles_df = sketches.approx_quantiles(
        _read_cleaned(spark, data_dir), ["snapshot_id", "product"], "amount", QUANTILES
    )
    return quantiles_df.withColumnRenamed("values", "amounts")


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients that account for roughly 1% or more of a snapshot's rows."""
    return sketches.find_heavy_hitters(_read_cleaned(spark, data_dir), "client_id")


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise snapshot similarity to detect stale, partial or misnumbered deliveries."""
    return sketches.snapshot_overlap(_read_cleaned(spark, data_dir), MOVEMENTS.values)


def learn_correction_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the changed rows of the latest snapshot comparison using a model trained on ground-truth ids."""
    return correction_matcher.train_and_test(
        read_table(spark, data_dir, "tagged_movements"), new_output(spark)
    )


def suggest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a direction for movements that lack one and for the held-out test set."""
    return direction.publish_suggestions(
        read_current(spark, data_dir), new_output(spark)
    ).read("suggestions")


def predict_revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted revision risk and actual outcome for each row of the second-to-last snapshot."""
    return revision_risk.train_and_test(read_raw(spark, data_dir), new_output(spark))
