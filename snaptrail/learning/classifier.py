"""Spark ML binary classifiers over ``tokens``, an array of string features."""

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    ProbabilisticClassificationModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, lit, regexp_extract_all

from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df

# Tokens are hashed, so the model's size does not grow with the vocabulary.
FEATURE_COUNT = 1 << 14

Model = ProbabilisticClassificationModel


def build_feature_tokens(**features: str) -> Column:
    """Build one ``name=value`` token per SQL expression. Null is treated as its own category."""
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({value}))" for name, value in features.items()
    )
    return expr(f"array({tokens})")


def words(column: str) -> Column:
    """Extract the distinct lowercase words from the full text, excluding numbers."""
    return array_distinct(
        regexp_extract_all(
            expr(f"lower(coalesce({column}, ''))"), lit(r"[\p{L}\p{M}]+"), 0
        )
    )


def train_naive_bayes(examples: DataFrame) -> Model:
    """Train Naive Bayes in a single pass on ``tokens``, a boolean ``label`` and a count as ``weight``."""
    with scratch.scope():
        return NaiveBayes(weightCol="weight").fit(_build_training_set(examples))


def train_logistic_regression(examples: DataFrame, path: str) -> Model:
    """Train and save a logistic regression model, and return the reloaded copy.

    Takes the same input as :func:`train_naive_bayes`, but suits correlated features.
    """
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    with scratch.scope():
        estimator.fit(_build_training_set(examples)).save(path)
    # Unlike the fitted model, the reloaded one does not serialize its training data and session into tasks.
    return load_logistic_regression(path)


def load_logistic_regression(path: str) -> Model:
    return LogisticRegressionModel.load(path)


def with_probability(model: Model, df: DataFrame, name: str) -> DataFrame:
    """Add a column with each row's positive-class probability."""
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(_hash_features(df)).select(
        *df.columns, probability.alias(name)
    )


def _build_training_set(examples: DataFrame) -> DataFrame:
    """Merge duplicate examples by summing weights. An empty placeholder per class keeps any input trainable."""
    types = {"tokens": "array<string>", "label": "boolean", "weight": "bigint"}
    placeholders = [
        {"tokens": [], "label": label, "weight": 1} for label in (False, True)
    ]
    merged = (
        examples.select(*types)
        .union(create_literal_df(examples.sparkSession, types, placeholders))
        .groupBy("tokens", expr("double(label) AS label"))
        .agg(expr("double(sum(weight)) AS weight"))
    )
    return _hash_features(scratch.save(merged).frame)


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=FEATURE_COUNT
    ).transform(df)
