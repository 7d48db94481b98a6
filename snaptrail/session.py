"""Spark session configuration and helpers for running concurrent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 6
# Compressed rows expand to five to ten times their size in memory.
TASK_BYTES = 16 << 20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles more classes than the default cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Make high-cardinality columns fall back to plain encoding. A large dictionary saves little after
# compression, and is slow both to build and to read.
SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(32 << 10)}

# For writes partitioned by snapshot. Each task keeps one open file and one buffered row group per
# partition; otherwise Spark buffers and sorts all of the task's rows first.
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "33",
    "parquet.block.size": str(4 << 20),
}
# With one split per core, a single extra split becomes a straggler that leaves all other cores idle.
SPLITS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("snaptrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a DataFrame to a cloned session so that ``settings`` do not affect other jobs."""
    return bind_to_session(df, _clone_session(df.sparkSession, settings))


def for_unsorted_write(df: DataFrame) -> DataFrame:
    """Configure a DataFrame to be written to a small number of partitions without a sort."""
    # Use a fresh clone: one created before the session's first observation would never report observed metrics.
    return with_settings(df, UNSORTED_WRITE_SETTINGS | SMALL_DICTIONARY_OPTIONS)


def with_small_tasks(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a cloned session that caps task input at ``TASK_BYTES``, so sorts and aggregations do not spill."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    conf = {
        key: str(min(parse_bytes(spark.conf.get(key)), TASK_BYTES)) for key in size_keys
    }
    splits_key = "spark.sql.files.minPartitionNum"
    conf[splits_key] = spark.conf.get(splits_key, None) or str(
        SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return _get_or_clone_session(
        spark, conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def _get_or_clone_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a clone, cached until the caller's settings change because Spark recompiles code for each session."""
    return _get_cached_session(
        spark, frozenset(settings.items()), frozenset(spark.conf.getAll.items())
    )


@lru_cache(maxsize=8)
def _get_cached_session(
    spark: SparkSession, settings: frozenset, _parent_settings: frozenset
) -> SparkSession:
    return _clone_session(spark, dict(settings))


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    # Unlike a new session, a clone inherits all of the caller's runtime settings.
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session of the same application."""
    view_name = f"snaptrail_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run ``job(item)`` for each item in a thread pool, so that small stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
