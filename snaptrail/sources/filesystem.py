"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count a folder's direct children that match a glob. Return 0 if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) if fs.exists(hadoop_path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme that tasks need."""
    return _resolve(spark, path)[1].toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    return _resolve(spark, path)[1].depth()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. If it already exists, it must be empty."""
    fs, hadoop_path = _resolve(spark, path)
    if list_names(spark, path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return hadoop_path.toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


class TemporaryFolder:
    """A folder that is created on construction and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
