"""Record linkage for changed movements, trained on a feed with ground-truth ids.

The rule-based matcher only pairs unmatched rows one-to-one on an unchanged key. This module uses
several blocking keys, each generating candidate pairs by closest amount, so no block is ever
cross-joined. A model scores the candidates, and mutual best matches are paired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from snaptrail.functions.hashing import fingerprint
from snaptrail.functions.measures import counts
from snaptrail.learning import classifier
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff, timeline
from snaptrail.operators.identity import CHANGEABLE_COLUMNS
from snaptrail.operators.pairing import pair_by_amount
from snaptrail.operators.staging import stage
from snaptrail.outcomes import CORRECTED, UNCHANGED
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import VersionedDataset

PAIR = ["snapshot_id", "old_row_no", "new_row_no"]
PAIR_TYPES = dict.fromkeys(PAIR, "bigint") | {"score": "double"}

# Blocking keys: the columns on which a candidate pair must match, per blocking strategy.
GROUPINGS = {
    "key": MOVEMENTS.key,
    "key_and_description": [*MOVEMENTS.key, "description"],
    "client_and_amount": ["client_id", "amount"],
    **{
        f"key_but_{excluded}": [name for name in MOVEMENTS.key if name != excluded]
        for excluded in CHANGEABLE_COLUMNS
    },
}
LEAST_SCORE = 0.5
SAME_ID = "old_row.txn_id = new_row.txn_id"


def train_and_test(tagged: DataFrame, output: VersionedDataset) -> DataFrame:
    """Train on ``txn_id`` labels from all snapshot diffs but the last, then match the last without them.

    Publishes the ``model``, the predicted ``pairs``, and their ``quality`` against the rule-based baseline.
    With fewer than three snapshots, publishes nothing and returns an empty DataFrame.
    """
    ids = timeline.collect_snapshot_ids(tagged)
    if len(ids) < 3:
        return create_literal_df(tagged.sparkSession, PAIR_TYPES)
    is_last = expr(f"snapshot_id = {ids[-1]}")
    with scratch.scope(), output.new_edition() as version:
        changes = _compute_changes(tagged, ids, ["txn_id"])
        candidates = scratch.save(_generate_candidate_pairs(changes)).frame
        examples = (
            candidates.where(~is_last)
            .selectExpr("tokens", f"{SAME_ID} AS label", "1 AS weight")
            .dropna()
        )
        model = classifier.train_logistic_regression(
            examples, version.location("model")
        )

        best_pairs = scratch.save(
            _select_best_pairs(model, candidates.where(is_last))
        ).frame
        version.write("quality", _compute_f1_scores(best_pairs, changes.where(is_last)))
        return version.write("pairs", best_pairs.select(*PAIR_TYPES))


def pair_changes(raw: DataFrame, model_dataset: VersionedDataset) -> DataFrame:
    """Pair the changed rows of a feed without ids, using the published model."""
    model = classifier.load_logistic_regression(
        model_dataset.latest().location("model")
    )
    return _select_best_pairs(
        model,
        _generate_candidate_pairs(
            _compute_changes(raw, timeline.collect_snapshot_ids(raw), [])
        ),
    ).select(*PAIR_TYPES)


def _compute_changes(
    raw: DataFrame, ids: Sequence[int], label_columns: Sequence[str]
) -> DataFrame:
    row_struct = f"struct({', '.join(['row_no', *label_columns, *MOVEMENTS.values])})"
    compared = diff.pair_rows(diff.save_comparable(stage(raw, MOVEMENTS), row_struct))
    return scratch.save(
        timeline.exclude_first_snapshot(compared, ids)
        .where(f"outcome != '{UNCHANGED}'")
        .drop(*diff.KEY)
    ).frame


def _get_unmatched_rows(changes: DataFrame) -> DataFrame:
    sides = changes.selectExpr(
        "snapshot_id", "stack(2, true, old_row, false, new_row) AS (is_old, this_row)"
    )
    return sides.where("this_row IS NOT NULL").select(
        "snapshot_id", "is_old", "this_row.*"
    )


def _generate_candidate_pairs(changes: DataFrame) -> DataFrame:
    """Return candidate pairs with both rows and the feature ``tokens`` that describe their differences."""
    blocking_keys = [
        struct(lit(strategy).alias("way"), fingerprint(columns).alias("agreed"))
        for strategy, columns in GROUPINGS.items()
    ]
    # Missing amounts are often corrected, so treat them as zero to keep those rows as candidates.
    blocked_rows = (
        _get_unmatched_rows(changes)
        .fillna({"amount": 0})
        .select("*", inline(array(*blocking_keys)))
    )
    candidates = (
        pair_by_amount(blocked_rows, ["snapshot_id", "way", "agreed"])
        .groupBy(*PAIR)
        .agg(sort_array(collect_list("way")).alias("ways"))
    )
    for side in ("old", "new"):
        side_rows = changes.selectExpr(
            "snapshot_id",
            f"{side}_row.row_no AS {side}_row_no",
            f"{side}_row",
            f"outcome AS {side}_outcome",
        )
        candidates = candidates.join(side_rows, ["snapshot_id", f"{side}_row_no"])

    diff_conditions = {
        name: f"NOT old_row.{name} <=> new_row.{name}" for name in MOVEMENTS.values
    }
    changed_columns = (
        "concat_ws(',', "
        + ", ".join(
            f"IF({condition}, '{name}', NULL)"
            for name, condition in diff_conditions.items()
        )
        + ")"
    )
    relative_gap = "try_divide(abs(double(old_row.amount - new_row.amount)), abs(old_row.amount) + abs(new_row.amount))"
    feature_tokens = classifier.build_feature_tokens(
        **diff_conditions,
        changed=changed_columns,
        outcomes="concat(old_outcome, '/', new_outcome)",
        amount_gap=f"floor(log2({relative_gap}))",
        signs="struct(sign(old_row.amount), sign(new_row.amount))",
        days_apart="floor(log2(abs(datediff(old_row.movement_date, new_row.movement_date))))",
    )
    return candidates.select(
        *PAIR, "old_row", "new_row", concat("ways", feature_tokens).alias("tokens")
    )


def _select_best_pairs(model: classifier.Model, candidates: DataFrame) -> DataFrame:
    """Keep mutual best matches above the score threshold. A row has at most one candidate per blocking key."""
    sort_order = [desc("score"), "old_row_no", "new_row_no"]
    ranks = {
        f"{side}_rank": row_number().over(
            Window.partitionBy("snapshot_id", f"{side}_row_no").orderBy(*sort_order)
        )
        for side in ("old", "new")
    }
    above_threshold = classifier.with_probability(model, candidates, "score").where(
        f"score > {LEAST_SCORE}"
    )
    return (
        above_threshold.withColumns(ranks)
        .where("old_rank = 1 AND new_rank = 1")
        .select(*PAIR_TYPES, "old_row", "new_row")
    )


def _compute_f1_scores(best_pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute F1 for the learned and rule-based matchers, over pairs and unmatched rows with known ids."""
    shared_ids = (
        _get_unmatched_rows(changes)
        .where("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(expr("min(is_old) < max(is_old) AS shared"))
        .agg(count_if("shared"))
    )
    pair_counts = [
        pairs.agg(
            lit(method).alias("method"),
            expr(f"count({SAME_ID}) AS proposed_pairs"),
            *counts(right_pairs=SAME_ID),
        )
        for method, pairs in (
            ("learned", best_pairs),
            ("fixed_rule", changes.where(f"outcome = '{CORRECTED}'")),
        )
    ]
    return (
        DataFrame.union(*pair_counts)
        .withColumn("shared_ids", shared_ids.scalar())
        .selectExpr(
            "*", "try_divide(2 * right_pairs, proposed_pairs + shared_ids) AS quality"
        )
    )
