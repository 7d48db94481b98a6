"""Executor-side file access for features that Spark's readers lack: byte ranges, footers and streams."""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from snaptrail.sources import filesystem
from snaptrail.sources.frames import create_literal_df

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUALIFIED_PATH = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
HIDDEN = re.compile(r"(?:^|/)[._]")
# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path as listed by Spark (scheme-qualified and unescaped) to an Arrow file system and path."""
    scheme, authority, fs_path = QUALIFIED_PATH.fullmatch(path).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return arrow_fs, root.rstrip("/") + fs_path


def open_file(path: str) -> pa.NativeFile:
    arrow_fs, fs_path = resolve_path(path)
    return arrow_fs.open_input_file(fs_path)


def list_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Recursively list the given entries of a folder, returning each relative ``file`` path and its ``length``.

    Unlike Spark's own listing, this includes empty files. Both skip hidden files and folders.
    """
    root = filesystem.qualify_path(spark, folder)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, fs_path = resolve_path(root)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            infos = arrow_fs.get_file_info([f"{fs_path}/{name}"])
            if not infos[0].is_file:
                infos = arrow_fs.get_file_info(
                    fs.FileSelector(f"{fs_path}/{name}", recursive=True)
                )
            files = [
                {"file": info.path[len(fs_path) + 1 :], "length": info.size}
                for info in infos
                if info.is_file
            ]
            if visible_files := [
                file for file in files if not HIDDEN.search(file["file"])
            ]:
                yield pa.RecordBatch.from_pylist(visible_files)

    names_df = create_literal_df(
        spark, {"name": "string"}, [{"name": name} for name in names]
    )
    return names_df.mapInArrow(walk, "file string, length bigint")
