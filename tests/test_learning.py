from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from snaptrail.learning import correction_matcher, direction, revision_risk
from snaptrail.movements import TAGGED_MOVEMENTS
from snaptrail.queries.common import read_current, read_raw
from snaptrail.sources.frames import read_table
from tests import model
from tests.support import amounts, to_multiset, make_raw_df


def diff_latest_snapshots(rows):
    *_, (previous_id, old_rows), (latest_id, new_rows) = model.clean_snapshots(
        rows
    ).items()
    return previous_id, latest_id, model.diff_snapshots(old_rows, new_rows)


def test_direction_suggestions_meet_accuracy_threshold_without_label_leakage(
    spark, data_root, output
):
    current_df = read_current(spark, f"{data_root}/sf0.01")
    edition = direction.publish_suggestions(current_df, output)
    suggestions_df = edition.read("suggestions")
    assert (
        suggestions_df.count()
        == current_df.where("direction IS NULL OR record_id % 5 = 0").count()
    )
    correct = [
        row.direction == row.suggested_direction
        for row in suggestions_df.where("held_out").collect()
    ]
    assert edition.read("accuracy").first().accuracy == pytest.approx(
        sum(correct) / len(correct)
    )
    assert sum(correct) / len(correct) >= 0.75

    flipped_label = expr(
        "IF(record_id % 5 = 0, decode(direction, 'ENTRADA', 'SALIDA', 'SALIDA', 'ENTRADA'), direction)"
    )
    rerun_df = direction.publish_suggestions(
        current_df.withColumn("direction", flipped_label), output
    ).read("suggestions")
    assert to_multiset(rerun_df.drop("direction")) == to_multiset(
        suggestions_df.drop("direction")
    )


def test_inflow_probability_is_one_half_without_labels(spark, odd_tables, output):
    current_df = read_current(spark, odd_tables).withColumn(
        "direction", lit(None).cast("string")
    )
    suggestions_df = direction.publish_suggestions(current_df, output).read(
        "suggestions"
    )
    assert to_multiset(suggestions_df.select("inflow_probability")) == to_multiset(
        [[0.5]] * current_df.count()
    )


def test_revision_risk_ranks_revised_rows_higher_without_label_leakage(
    spark, data_root, output
):
    raw_df = read_raw(spark, f"{data_root}/sf0.01")
    previous_id, _, diff = diff_latest_snapshots(raw_df.collect())
    risks_df = revision_risk.train_and_test(raw_df, output)
    expected_labels = [
        (previous_id, old, outcome != "UNCHANGED")
        for old, _, outcome in diff
        if old is not None
    ]
    assert to_multiset(risks_df.drop("risk")) == to_multiset(expected_labels)

    positives = [row.risk for row in risks_df.where("revised").collect()]
    negatives = sorted(row.risk for row in risks_df.where("NOT revised").collect())
    auc = sum(
        bisect_left(negatives, risk) + bisect_right(negatives, risk)
        for risk in positives
    ) / (2 * len(negatives) * len(positives))
    assert auc >= 0.6 and output.read(
        "quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    rescored_df = revision_risk.score_snapshots(
        raw_df.where(f"snapshot_id = {previous_id}"), output
    )
    assert to_multiset(rescored_df) == to_multiset(risks_df.drop("revised"))


def test_learned_matcher_outperforms_fixed_rule_and_predicts_without_ids(
    spark, data_root, output
):
    tagged_df = read_table(spark, f"{data_root}/sf0.01", "tagged_movements")
    rows = tagged_df.collect()
    previous_id, latest_id, diff = diff_latest_snapshots(rows)
    old_ids = {row.row_no: row.txn_id for row in rows if row.snapshot_id == previous_id}
    new_ids = {row.row_no: row.txn_id for row in rows if row.snapshot_id == latest_id}
    changes = [(old, new) for old, new, outcome in diff if outcome != "UNCHANGED"]
    corrected_ids = {old_ids.get(old) for old, _ in changes} & {
        new_ids.get(new) for _, new in changes
    } - {None}

    def f1_score(pairs):
        correct = [
            old_ids[old] == new_ids[new]
            for old, new in pairs
            if None not in (old_ids[old], new_ids[new])
        ]
        return 2 * sum(correct) / (len(correct) + len(corrected_ids))

    pairs_df = correction_matcher.train_and_test(tagged_df, output)
    learned_pairs = [(row.old_row_no, row.new_row_no) for row in pairs_df.collect()]
    baseline_pairs = [
        (old, new) for old, new, outcome in diff if outcome == "CORRECTED"
    ]
    assert all(len(set(side)) == len(learned_pairs) for side in zip(*learned_pairs))
    assert f1_score(learned_pairs) > f1_score(baseline_pairs)
    reported_scores = dict(output.read("quality").select("method", "quality").collect())
    assert reported_scores == pytest.approx(
        {"learned": f1_score(learned_pairs), "fixed_rule": f1_score(baseline_pairs)}
    )
    untagged_df = tagged_df.where(f"snapshot_id >= {previous_id}").drop("txn_id")
    assert to_multiset(
        correction_matcher.pair_changes(untagged_df, output)
    ) == to_multiset(pairs_df)


@pytest.mark.parametrize("job", [revision_risk, correction_matcher])
def test_training_requires_more_than_two_snapshots(spark, output, job):
    raw_df = make_raw_df(spark, {1: amounts(1), 2: amounts(2)}, TAGGED_MOVEMENTS)
    assert job.train_and_test(raw_df, output).isEmpty() and not output.editions()
