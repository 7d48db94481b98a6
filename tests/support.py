"""Shared test data builders and comparison helpers. All clients and institutions are fictional."""

import io
import math
import random
from collections import Counter
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from snaptrail.movements import MOVEMENTS
from snaptrail.sources.frames import create_literal_df
from tests import model

BASE_MOVEMENT = {
    "id_cliente": "A-1",
    "date": "2024-03-05",
    "product": "Ahorro",
    "type": "entrada",
    "fund": "Balanceado",
    "amount": 100.0,
    "description": "Abono",
    "commercial_name": "Banco Uno",
}
FILE_SCHEMA = pa.schema(
    [
        (name, pa.float64() if name == "amount" else pa.string())
        for name in BASE_MOVEMENT
    ]
)


def movement(**overrides):
    return BASE_MOVEMENT | overrides


def amounts(*values):
    return [movement(amount=float(value)) for value in values]


def make_raw_rows(snapshots):
    """Flatten a mapping of snapshot id to movements into raw rows."""
    return [
        row | {"snapshot_id": snapshot_id, "row_no": row_no}
        for snapshot_id, rows in snapshots.items()
        for row_no, row in enumerate(rows)
    ]


def make_raw_df(spark, snapshots, feed=MOVEMENTS):
    return create_literal_df(spark, feed.raw_types, make_raw_rows(snapshots))


def expected_history(snapshots, initial_history=()):
    cleaned = {
        snapshot_id: dict(enumerate(map(model.clean, rows)))
        for snapshot_id, rows in sorted(snapshots.items())
    }
    return Counter(model.replay(cleaned, initial_history))


def generate_high_churn_snapshots(seed, clients=12, ids=(0, 1, 2, 4, 5, 9)):
    """Generate low-cardinality snapshots with frequent duplicates, corrections and ambiguous matches.

    The data is skewed towards the first client.
    """
    rng = random.Random(seed)
    client_amounts = {
        f"C-{i}": [rng.randrange(3) for _ in range(4 if i else 30)]
        for i in range(clients)
    }
    snapshots = {}
    for snapshot_id in ids:
        for values in client_amounts.values():
            for _ in range(min(rng.choice([0, 1, 1, 1, 2]), len(values))):
                values.pop(rng.randrange(len(values)))
            values.extend(rng.randrange(3) for _ in range(rng.choice([0, 1, 1, 1, 2])))
        rows = [
            movement(
                id_cliente=client,
                amount=float(value) or None,
                type=rng.choice(["in", " Entrada"]),
                product=None,
            )
            for client, values in client_amounts.items()
            for value in values
        ]
        snapshots[snapshot_id] = rng.sample(rows, len(rows))
    return snapshots


def parquet_bytes(rows, schema=FILE_SCHEMA, **options):
    sink = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows, schema), sink, **options)
    return sink.getvalue()


def write_snapshot_files(folder, snapshots):
    for snapshot_id, rows in snapshots.items():
        (folder / MOVEMENTS.file_name(snapshot_id)).write_bytes(parquet_bytes(rows))


def inject_null_amount(monkeypatch, job, amount):
    """Patch a load job to write null instead of ``amount``, injecting a fault for its checks to detect."""
    original = job.extend_history
    corrupted = expr(f"nullif(amount, {amount})")
    monkeypatch.setattr(
        job,
        "extend_history",
        lambda *args: original(*args).withColumn("amount", corrupted),
    )


def simulate_executor_loss(spark):
    """Unregister all shuffle output, as Spark does when the executors storing it are lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset, treating NaNs as equal."""
    return Counter(map(_hashable, rows.collect() if hasattr(rows, "collect") else rows))


def _hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_job_metrics(spark):
    """Yield job metrics, populated on exit: ``jobs``, ``stages``, ``rows_read``, ``rows_shuffled`` and ``plans``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Skipped stages are evicted from the status store first.
    stage_ids = list(filter(sc.statusTracker().getStageInfo, stage_ids))
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(len(job_ids) + 10)
    )
    executions = [executions.apply(index) for index in range(executions.size())]
    metrics.jobs = len(job_ids)
    metrics.stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in metrics.stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in metrics.stages)
    metrics.plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_group
    ]
