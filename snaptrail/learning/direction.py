"""Predict the direction of movements with a missing or invalid type from their other columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr

from snaptrail.learning import classifier
from snaptrail.movements import INFLOW, OUTFLOW
from snaptrail.sources.publication import DatasetVersion, VersionedDataset


def publish_suggestions(
    current: DataFrame, output: VersionedDataset, hold_out_every: int = 5
) -> DatasetVersion:
    """Publish ``suggestions`` for unlabelled and held-out movements, along with the holdout ``accuracy``.

    Labelled movements whose record id is divisible by ``hold_out_every`` are excluded from training.
    """
    is_labelled = f"(direction IN ('{INFLOW}', '{OUTFLOW}')) IS TRUE"
    feature_tokens = classifier.build_feature_tokens(
        product="product", fund="fund", entity="entity", sign="sign(amount)"
    )
    movements = current.withColumns(
        {
            "tokens": concat(feature_tokens, classifier.words("description")),
            "held_out": expr(f"{is_labelled} AND record_id % {hold_out_every} = 0"),
        }
    )
    is_training = expr(f"{is_labelled} AND NOT held_out")
    examples = movements.where(is_training).selectExpr(
        "tokens", f"direction = '{INFLOW}' AS label", "1 AS weight"
    )
    model = classifier.train_naive_bayes(examples)
    scored = classifier.with_probability(
        model, movements.where(~is_training), "inflow_probability"
    ).selectExpr(
        "record_id",
        "version",
        "held_out",
        "direction",
        f"IF(inflow_probability >= 0.5, '{INFLOW}', '{OUTFLOW}') AS suggested_direction",
        "inflow_probability",
    )
    with output.new_edition() as version:
        held_out = version.write("suggestions", scored).where("held_out")
        accuracy = "avg(int(direction = suggested_direction)) AS accuracy"
        version.write(
            "accuracy", held_out.selectExpr("count(*) AS held_out_movements", accuracy)
        )
    return version
