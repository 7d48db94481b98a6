"""Write web pages to compressed WARC archives and read archives in parallel splits."""

import math
import string
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    length,
    md5,
    sha2,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.llm.blocks import BLOCK_SIZE, iter_blocks
from snaptrail.llm.columns import text_bytes, temp_column_name
from snaptrail.llm.corpus import broadcast_if_small
from snaptrail.llm.warc_format import BLANK_LINE, ArchiveReader, Record, pack_record
from snaptrail.sources import filesystem, scratch
from snaptrail.sources.task_files import resolve_path, open_file

SUFFIX = ".warc.gz"
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
SPLIT_BYTES = 64 << 20
MIN_SPLIT_BYTES = 256 << 10

RECORD_TYPES = (
    "path string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, http_headers string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    record and the rest as revisit records. Null ids sort last, and pages tied for the lowest id are
    all responses. Duplicate rows produce duplicate records. A null URL is written as ``about:blank``,
    and other columns are ignored.

    Each task writes one archive to a hidden temporary file and renames it on completion, so task
    retries do not duplicate records. ``_SUCCESS`` marks the folder as complete.
    """
    spark = pages.sparkSession
    folder = filesystem.make_new_folder(spark, folder)
    hashed_df = (
        pages.select(
            "page_id", col("url").cast("string"), text_bytes("html").alias("payload")
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn(
            "record",
            md5(to_json(struct(col("page_id").cast("string"), "url", "digest"))),
        )
    )
    original_expr = expr(
        "min(struct(page_id IS NULL AS nameless, page_id, record, url)) AS original"
    )
    by_digest = hashed_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    date = (
        (captured or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch.scope():
        # The lookup holds only duplicated payloads, so it can often be broadcast to avoid shuffling the pages.
        duplicates = scratch.save(
            by_digest.agg(original_expr, F.count("*").alias("pages"))
            .where("pages > 1")
            .drop("pages")
        )
        records_df = hashed_df.join(
            broadcast_if_small(duplicates), "digest", "left"
        ).withColumns(
            {
                "original": expr("IF(original.page_id <=> page_id, NULL, original)"),
                "page_id": url_encode(col("page_id").cast("string")),
            }
        )
        counts_df = records_df.mapInArrow(
            partial(_write_archive, folder=folder, date=date), "records bigint"
        )
        total = counts_df.agg(F.sum("records")).first()[0] or 0
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return total


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` archives under ``path``. Each record must be compressed separately.

    Archives are divided into splits of ``split_bytes``, by default sized to use all cores and capped
    at 64 MB. A task scans its split for the gzip magic bytes, accepts a candidate once it and its
    successors decode as records, and reads the records that start in the split. The result does not
    depend on the split size. A corrupt archive fails the job, and an empty one yields no records.

    ``headers`` holds the WARC headers, keyed by lowercase name. An HTTP message is split into
    ``http_headers`` and ``payload``; for any other record, the payload is the whole content block.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup="true"
    )
    files_df = reader.load(path).select("path", "length")
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    target_split_bytes = math.ceil(
        total_bytes / (2 * spark.sparkContext.defaultParallelism)
    )
    step = split_bytes or min(SPLIT_BYTES, max(MIN_SPLIT_BYTES, target_split_bytes))
    splits_df = files_df.where("length > 0").selectExpr(
        "path", f"explode(sequence(0, length - 1, {step})) AS start"
    )
    schema = StructType.fromDDL(RECORD_TYPES)
    n_partitions = max(1, math.ceil(total_bytes / max(step, MIN_SPLIT_BYTES)))
    read_fn = partial(_read_splits, step=step, schema=to_arrow_schema(schema))
    return splits_df.repartition(n_partitions).mapInArrow(read_fn, schema)


def with_page_id(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Add ``page_id`` from the header written by :func:`write_warc`, or null if the header is absent."""
    return records.withColumn(
        "page_id", url_decode(col("headers")[PAGE_ID_HEADER.lower()]).try_cast(id_type)
    )


def with_originals(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit record refers to.

    The struct is null for other record types and when the response is missing from the input.
    """
    join_key = temp_column_name()
    referenced_ids = scratch.save(
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    responses_df = records.where("record_type = 'response'").join(
        broadcast_if_small(referenced_ids), "record_id", "left_semi"
    )
    originals_df = responses_df.groupBy(col("record_id").alias(join_key)).agg(
        first(struct(*columns)).alias("original")
    )
    is_matched_revisit = (col("record_type") == "revisit") & (
        col("refers_to") == col(join_key)
    )
    # Records without a reference join on their own id to avoid skew from null join keys.
    join_condition = coalesce("refers_to", "record_id") == col(join_key)
    joined_df = records.drop("original").join(
        broadcast_if_small(scratch.save(originals_df)), join_condition, "left"
    )
    return joined_df.withColumn(
        "original", when(is_matched_revisit, col("original"))
    ).drop(join_key)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    blocks = iter_blocks(batches, "payload")
    first_block = next(blocks, None)
    if first_block is None:
        return
    fs, output_dir = resolve_path(folder)
    temp_path = f"{output_dir}/.{uuid4().hex}.unfinished"
    count = 0
    with fs.open_output_stream(temp_path, compression=None) as file:
        for block in chain([first_block], blocks):
            file.write(b"".join(_pack_page(page, date) for page in block.to_pylist()))
            count += len(block)
    fs.move(
        temp_path, f"{output_dir}/pages-{TaskContext.get().partitionId():06}{SUFFIX}"
    )
    yield pa.record_batch({"records": [count]})


def _pack_page(page: dict, date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    return pack_record(
        headers, http_headers + BLANK_LINE + (b"" if original else page["payload"])
    )


def _record_id(page: dict) -> str:
    return f"<{UUID(page['record'], version=3).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or NO_URL, safe=string.punctuation)


def _read_splits(
    batches: Iterator[pa.RecordBatch], step: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["path"]) as file:
            for record in ArchiveReader(file, split["path"]).records_starting_in(
                split["start"], split["start"] + step
            ):
                rows.append(_record_to_row(record, split["path"]))
                if (size := size + len(record.block) + record.length) >= BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record, path: str) -> dict:
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        header_bytes, _, payload = record.block.partition(BLANK_LINE)
        http_headers = header_bytes.decode("latin-1")
    return {
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "http_headers": http_headers,
        "payload": payload,
    }
