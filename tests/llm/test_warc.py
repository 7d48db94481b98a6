import gzip
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from snaptrail.llm import warc
from snaptrail.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchive,
    pack_record,
)
from snaptrail.sources.frames import read_table
from tests.llm.corpora import make_edge_case_pages
from tests.support import to_multiset


def make_gzip_member(number, block):
    return pack_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{number}>"}, block
    )


def repack_uncompressed(gzip_member):
    """Repack a gzip member without compression so that its block appears verbatim in the archive."""
    return gzip.compress(gzip.decompress(gzip_member), compresslevel=0)


def read_in_ranges(content, step):
    reader = ArchiveReader(pa.BufferReader(content), "test")
    split_offsets = range(0, len(content), step)
    return [
        record.block
        for start in split_offsets
        for record in reader.records_starting_in(start, start + step)
    ]


@pytest.fixture(scope="module")
def tricky_blocks():
    """Return synthetic blocks with false record boundaries: magic bytes, plain gzip, and small and large nested archives."""
    rng = random.Random(5)
    nested_members = [
        make_gzip_member(f"inner-{i}", rng.randbytes(900)) for i in range(150)
    ]
    return [
        b"",
        GZIP_MAGIC * 40,
        gzip.compress(b"no record"),
        b"".join(nested_members[:3]),
        b"".join(nested_members),
        b"x",
        nested_members[0],
    ]


@pytest.mark.parametrize("step", [1, 2, 97, 1000, 70_000, 10**9])
def test_splits_read_each_record_exactly_once_and_ignore_false_boundaries(
    tricky_blocks, step
):
    content = b"".join(
        repack_uncompressed(make_gzip_member(i, block))
        for i, block in enumerate(tricky_blocks)
    )
    assert read_in_ranges(content, step) == tricky_blocks


@pytest.mark.parametrize("step", [50, 3000, 10**9])
@pytest.mark.parametrize(
    "damage", ["cut off", "flipped", "trailing bytes", "one member"]
)
def test_corrupt_archive_raises(step, damage):
    # The archive is corrupted on purpose for this test.
    content = b"".join(
        make_gzip_member(i, random.Random(i).randbytes(2000)) for i in range(60)
    )
    corrupt_archives = {
        "cut off": content[:-5],
        "flipped": content[:100_000]
        + bytes([content[100_000] ^ 1])
        + content[100_001:],
        "trailing bytes": content + b"junk",
        "one member": gzip.compress(gzip.decompress(content)),
    }
    with pytest.raises(CorruptArchive):
        read_in_ranges(corrupt_archives[damage], step)


def test_pages_round_trip_across_split_sizes(spark, odd_corpus, tmp_path, either_path):
    output_dir = str(tmp_path / "crawl 1%20")
    assert warc.write_warc(
        read_table(spark, odd_corpus, "pages").repartition(2), output_dir
    ) == len(make_edge_case_pages())
    for split_bytes in (None, 211):
        records_df = warc.with_originals(
            warc.with_page_id(warc.read_warc(spark, output_dir, split_bytes))
        )
        actual_df = records_df.selectExpr(
            "page_id", "CAST(coalesce(original.payload, payload) AS string)"
        )
        assert to_multiset(actual_df) == to_multiset(
            (page_id, html or "") for page_id, _, html in make_edge_case_pages()
        )
    assert {"about:blank", "https://site.example/a%20b%0D%0Ac:%20%C3%BC"} < {
        row.url for row in records_df.collect()
    }
    assert to_multiset(
        records_df.where("record_type = 'revisit'")
        .selectExpr("length(payload)")
        .distinct()
    ) == to_multiset([[0]])


def test_write_warc_produces_standard_gzip_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = spark.sql(
        "SELECT 7 AS page_id, 'https://site.example/' AS url, 'hi' AS html"
    )
    warc.write_warc(
        pages_df, str(tmp_path), captured=datetime(2024, 3, 5, tzinfo=timezone.utc)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and content.endswith(b"2\r\n\r\nhi\r\n\r\n")
    assert b"\r\nWARC-Date: 2024-03-05T00:00:00Z\r\n" in content
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path))


def test_read_warc_parses_third_party_records_and_fails_on_corrupt_file(
    spark, tmp_path
):
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nNote: one\r\n two\r\nContent-Length: 2"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(header + b"\r\n\r\nok\r\n\r\n"))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    (row,) = warc.read_warc(spark, str(tmp_path)).collect()
    assert (row.record_type, row.headers["note"], row.http_headers, row.payload) == (
        "warcinfo",
        "one two",
        None,
        b"ok",
    )
    (tmp_path / "b.warc.gz").write_bytes(b"made-up junk")
    with pytest.raises(PythonException, match="No record at byte 0"):
        warc.read_warc(spark, str(tmp_path)).collect()
