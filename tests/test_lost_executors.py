from snaptrail.movements import MOVEMENTS
from snaptrail.operators.versions import trace_raw_versions
from tests.support import (
    to_multiset,
    generate_high_churn_snapshots,
    simulate_executor_loss,
    make_raw_df,
)


def test_record_ids_are_stable_after_executor_loss(spark, crowded):
    jvm_context = spark.sparkContext._jsc.sc()
    num_persisted_before = jvm_context.getPersistentRDDs().size()
    versions_df = trace_raw_versions(
        make_raw_df(spark, generate_high_churn_snapshots(seed=9, ids=(1, 2, 3))),
        MOVEMENTS,
    )
    rows_before_loss = to_multiset(versions_df)

    assert jvm_context.getPersistentRDDs().size() <= num_persisted_before
    simulate_executor_loss(spark)
    assert to_multiset(versions_df) == rows_before_loss
