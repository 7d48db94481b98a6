"""Reports on current movements and source data quality."""

from pyspark.sql import DataFrame, SparkSession

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import description_rules, reports, staging
from snaptrail.plans.publish import publish_flagged_rows
from snaptrail.queries.common import new_output, read_current, read_history, read_raw
from snaptrail.sources.frames import read_table


def quality_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each quality flag per snapshot."""
    return staging.count_flags(
        staging.stage(read_raw(spark, data_dir), MOVEMENTS), MOVEMENTS
    )


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a raw copy of every flagged row with the names of its quality flags."""
    return publish_flagged_rows(read_raw(spark, data_dir), MOVEMENTS, new_output(spark))


def sign_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, positive and zero amounts per direction."""
    return reports.sign_by_direction(read_current(spark, data_dir))


def volume_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movement counts, inflows and outflows per product, ranked by descending count."""
    return reports.volume_by_product(read_current(spark, data_dir))


def volume_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movement counts, inflows and outflows per fund, ranked by descending count."""
    return reports.volume_by_fund(read_current(spark, data_dir))


def entity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's share of the current movements."""
    return reports.entity_share(read_current(spark, data_dir))


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movements on each of the ten latest business dates."""
    return reports.latest_dates(read_current(spark, data_dir))


def most_revised_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by number of corrections and deletions."""
    return reports.most_revised_clients(read_history(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current movements whose description implies the opposite direction."""
    rules = read_table(spark, data_dir, "description_rules")
    return description_rules.find_conflicts(read_current(spark, data_dir), rules)
