"""Predict which movements the next snapshot is likely to correct or delete."""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from snaptrail.learning import classifier
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, timeline
from snaptrail.operators.skew import skew_safe_join
from snaptrail.operators.staging import clean
from snaptrail.outcomes import UNCHANGED
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import VersionedDataset

RISK_TYPES = {
    "snapshot_id": "bigint",
    "row_no": "bigint",
    "risk": "double",
    "revised": "boolean",
}

# A snapshot's as-of date is this quantile of its dates, which is robust to a few future-dated outliers.
TODAY_QUANTILE = 0.999


def train_and_test(raw: DataFrame, output: VersionedDataset) -> DataFrame:
    """Train on all snapshot diffs but the last, then score the second-to-last snapshot.

    Publishes the ``model``, the predicted ``risks`` with actual outcomes, and their ranking
    ``quality``. With fewer than three snapshots, publishes nothing and returns an empty DataFrame.
    """
    ids = timeline.collect_snapshot_ids(raw)
    if len(ids) < 3:
        return create_literal_df(raw.sparkSession, RISK_TYPES)
    with scratch.scope(), output.new_edition() as version:
        train_df = raw.where(f"snapshot_id < {ids[-1]}")
        snapshot_dates = _compute_snapshot_dates(train_df)
        model = classifier.train_logistic_regression(
            _with_tokens(_count_revision_outcomes(train_df, ids[:-1]), snapshot_dates),
            version.location("model"),
        )

        revised = (
            diff.diff_snapshots(raw.where(f"snapshot_id >= {ids[-2]}"), MOVEMENTS)
            .where(f"old_row_no IS NOT NULL AND outcome != '{UNCHANGED}'")
            .selectExpr("old_row_no AS row_no", "true AS revised")
        )
        scored = _score(model, raw.where(f"snapshot_id = {ids[-2]}"), snapshot_dates)
        risks = version.write(
            "risks",
            scored.join(revised, "row_no", "left").fillna(False).select(*RISK_TYPES),
        )
        version.write("quality", _compute_auc(risks))
    return risks


def score_snapshots(raw: DataFrame, model_dataset: VersionedDataset) -> DataFrame:
    """Use the published model to predict ``risk`` for each raw row, such as those of the latest snapshot."""
    return _score(
        classifier.load_logistic_regression(model_dataset.latest().location("model")),
        raw,
        _compute_snapshot_dates(raw),
    )


def _count_revision_outcomes(raw: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Count how many occurrences of each distinct row the next snapshot revised or kept, without pairing rows."""
    match_counts = diff.count_content_matches(
        clean(raw, MOVEMENTS), MOVEMENTS.values, ids
    )
    return (
        timeline.exclude_first_snapshot(match_counts, ids)
        .selectExpr(
            f"{timeline.previous_snapshot_sql(ids)} AS snapshot_id",
            *MOVEMENTS.values,
            "stack(2, true, old_left, false, unchanged) AS (label, weight)",
        )
        .where("weight > 0")
    )


def _compute_snapshot_dates(raw: DataFrame) -> scratch.Saved:
    as_of_date = expr(
        f"percentile(unix_date(movement_date), {TODAY_QUANTILE}) AS today"
    )
    return scratch.save(clean(raw, MOVEMENTS).groupBy("snapshot_id").agg(as_of_date))


def _with_tokens(cleaned: DataFrame, snapshot_dates: scratch.Saved) -> DataFrame:
    """Add feature tokens to each row, using only data from its own snapshot."""
    feature_tokens = classifier.build_feature_tokens(
        age="IF(movement_date IS NULL, NULL, floor(2 * log2(1 + greatest(today - unix_date(movement_date), 0))))",
        month_end="movement_date = last_day(movement_date)",
        product="product",
        direction="direction",
        sign="sign(amount)",
        no_fund="fund IS NULL",
        no_entity="entity IS NULL",
    )
    tokens = concat(feature_tokens, classifier.words("description"))
    return skew_safe_join(cleaned, snapshot_dates, ["snapshot_id"]).withColumn(
        "tokens", tokens
    )


def _score(
    model: classifier.Model, raw: DataFrame, snapshot_dates: scratch.Saved
) -> DataFrame:
    scored = classifier.with_probability(
        model, _with_tokens(clean(raw, MOVEMENTS), snapshot_dates), "risk"
    )
    return scored.select("snapshot_id", "row_no", "risk")


def _compute_auc(risks: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a revised row has a higher risk than an unchanged one."""
    labelled = risks.selectExpr("risk", "double(revised) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    row_counts = risks.selectExpr(
        "count(*) AS scored_rows", "count_if(revised) AS revised_rows"
    )
    return row_counts.withColumn("area_under_roc", lit(auc))
