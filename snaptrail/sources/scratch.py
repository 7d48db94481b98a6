"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates the plan's lineage, survives executor loss, and has a known size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from snaptrail.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[filesystem.TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snaptrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/snaptrail/{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class Saved:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    path: str
    rows: int
    measured: dict[str, Any]

    @property
    def size_in_bytes(self) -> int:
        return filesystem.size_in_bytes(self.frame.sparkSession, self.path)

    def narrowed(self, frame: DataFrame) -> "Saved":
        """Wrap a filter or projection of this table, keeping the row count and size as upper bounds."""
        return replace(self, frame=frame)


def save(frame: DataFrame, **metrics: Column) -> Saved:
    """Write a DataFrame and read it back, computing the aggregate ``metrics`` during the write.

    The table is deleted when the enclosing :func:`scope` exits, or on application exit if there is none.
    """
    spark = frame.sparkSession
    folder = filesystem.TemporaryFolder(spark, new_scratch_path(spark, "scratch"))
    temp_folders = _scoped_folders.get()
    if temp_folders is not None:
        temp_folders.append(folder)

    observation = Observation()
    aggregates = [column.alias(name) for name, column in metrics.items()]
    observed_df = frame.observe(observation, expr("count(*) AS _rows"), *aggregates)
    # Disable dictionary encoding so that the size on disk approximates the size in memory.
    observed_df.write.mode("append").option(
        "parquet.enable.dictionary", "false"
    ).parquet(folder.path)
    stats = dict(observation.get)
    return Saved(
        spark.read.schema(frame.schema).parquet(folder.path),
        folder.path,
        stats.pop("_rows"),
        stats,
    )


def save_result(
    build: Callable[..., DataFrame], *args: Any, **metrics: Column
) -> Saved:
    """Materialize ``build(*args)`` and delete the intermediate tables saved while computing it."""
    outer_context = copy_context()
    with scope():
        return outer_context.run(save, build(*args), **metrics)


@contextmanager
def scope() -> Iterator[None]:
    """Delete the tables saved inside the block on exit. Intended for jobs that write out their results."""
    temp_folders: list[filesystem.TemporaryFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
