"""Read a tree of drop folders, one per feed, as a DataFrame of files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index, when

from snaptrail.sources import filesystem, scratch
from snaptrail.sources.task_files import list_files

log = logging.getLogger(__name__)


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the ``file_path`` URI as a decoded relative path, stripping the scheme, host and ``folder``."""
    prefix = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{filesystem.depth(spark, folder)}}}/"
    return expr(
        f"url_decode(replace(regexp_replace(file_path, '{prefix}', ''), '+', '%2B'))"
    )


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the non-hidden files in the subfolders of ``root``, using the relative path as ``file_id``.

    Zero-byte files and multi-part directories named like a Parquet file are returned with empty
    content, so they fail validation and block their feed instead of being silently skipped.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    non_empty_df = files_df.select("*", "_metadata.file_path").select(
        relative_file_path(spark, root).alias("file_id"),
        col("modificationTime").cast("timestamp_ntz"),
        "content",
    )
    is_part_file = col("file").rlike(r"^[^/]+/[^/]+\.parquet/")
    file_id = when(is_part_file, substring_index("file", "/", 2)).otherwise(col("file"))
    invalid_files = scratch.save(
        list_files(spark, root, filesystem.list_names(spark, root))
        .where(is_part_file | (col("length") == 0))
        .select(file_id.alias("id"), is_part_file.alias("parts"))
        .distinct(),
        folder=expr("min(IF(parts, id, NULL))"),
    )
    if example := invalid_files.measured["folder"]:
        log.warning(
            "Refusing deliveries that are folders of parts, such as %s; load their feeds one by one",
            example,
        )
    return (
        non_empty_df.union(invalid_files.frame.select("id", lit(None), lit(b"")))
        .where("contains(file_id, '/')")
        .selectExpr(
            "file_id",
            "substring_index(file_id, '/', 1) AS folder",
            "substring(file_id, instr(file_id, '/') + 1) AS file_name",
            "modificationTime AS arrived_at",
            "content",
        )
    )
