"""Read public tokenizer files from any file system that Spark supports."""

import base64
import os

from pyspark.sql import SparkSession

from snaptrail.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the local directory set in TOKENIZER_DIR."""
    return f"{folder or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def read_file(spark: SparkSession, path: str) -> str:
    """Read text from a URI or a local path on the submitting machine. Executors do not need access to it."""
    if "://" in path:
        return filesystem.read_text(spark, path)
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_pieces(spark: SparkSession, path: str) -> list[bytes]:
    """Read the tokens from a rank file, where each line holds a base64-encoded token and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in read_file(spark, path).splitlines()
        if line.strip()
    ]
