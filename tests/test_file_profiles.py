import io
import math
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from snaptrail.plans.profile import profile_files
from snaptrail.queries import files as queries
from snaptrail.sources.frames import create_literal_df
from tests.support import amounts, to_multiset, parquet_bytes

NAN = float("nan")


def to_parquet_bytes(table):
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def expected_column_profiles(content):
    try:
        table = pq.read_table(io.BytesIO(content))
    except (pa.ArrowException, OSError):
        yield 0, None, "UNREADABLE", *[None] * 6
        return
    columns = [column.to_pylist() for column in table.columns]
    duplicate_count = len(table) - len(to_multiset(zip(*columns)))
    for position, (field, values) in enumerate(zip(table.schema, columns), start=1):
        is_numeric = any(
            check(field.type)
            for check in (
                pa.types.is_integer,
                pa.types.is_floating,
                pa.types.is_decimal,
            )
        )
        kind = (
            "NUMBER"
            if is_numeric
            else "TEXT" if "string" in str(field.type) else "OTHER"
        )
        finite_values = [
            float(value)
            for value in values
            if is_numeric and value is not None and math.isfinite(value)
        ]
        counts = (
            len(table),
            duplicate_count,
            values.count(None),
            len(to_multiset(value for value in values if value is not None)),
        )
        yield position, field.name, kind, *counts, min(
            finite_values, default=None
        ), max(finite_values, default=None)


def test_each_file_is_profiled_with_its_own_schema(spark, output):
    edge_cases = pa.table(
        {
            "amount": pa.array(
                [0.0, -0.0, NAN, NAN, math.inf, 1.5, None], pa.float32()
            ),
            "Type": ["", "", "12", "12", "a", "A", None],
            "exact": [Decimal("2.50")] * 6 + [Decimal("-7.25")],
            "date": pa.array([19_000] * 7, pa.date32()),
            "tags": [[1], [1], [], [], None, None, [2]],
            "far": pa.array([[10**17]] * 7, pa.list_(pa.timestamp("ms"))),
            "blob": [b"\xff"] * 6 + [b"ff"],
            "zoned": pa.array([0] * 6 + [1], pa.timestamp("ms", "Made/Up")),
        }
    )
    # The last file is deliberately truncated.
    empty = edge_cases.select(["Type"]).slice(0, 0)
    contents = [
        to_parquet_bytes(edge_cases),
        to_parquet_bytes(empty),
        parquet_bytes(amounts(*range(9))),
        to_parquet_bytes(edge_cases)[:-9],
    ]
    files = [
        {"id": file_id, "content": content} for file_id, content in enumerate(contents)
    ]
    profiles = profile_files(
        create_literal_df(spark, {"id": "int", "content": "binary"}, files),
        ["id"],
        output,
    )

    assert to_multiset(
        profiles.read("columns").where("id != 2").drop("column_type")
    ) == to_multiset(
        [
            (0, 1, "amount", "NUMBER", 7, 2, 1, 4, 0.0, 1.5),
            (0, 2, "Type", "TEXT", 7, 2, 1, 4, None, None),
            (0, 3, "exact", "NUMBER", 7, 2, 0, 2, -7.25, 2.5),
            (0, 4, "date", "OTHER", 7, 2, 0, 1, None, None),
            (0, 5, "tags", "OTHER", 7, 2, 2, 3, None, None),
            (0, 6, "far", "OTHER", 7, 2, 0, 1, None, None),
            (0, 7, "blob", "OTHER", 7, 2, 0, 2, None, None),
            (0, 8, "zoned", "OTHER", 7, 2, 0, 2, None, None),
            (1, 1, "Type", "TEXT", 0, 0, 0, 0, None, None),
            (3, 0, None, "UNREADABLE", None, None, None, None, None, None),
        ]
    )
    assert to_multiset(profiles.read("preview").groupBy("id").count()) == to_multiset(
        [(0, 5), (2, 5)]
    )
    assert to_multiset(profiles.read("amounts")) == to_multiset(
        [(0, 0.0, 1.5, 0.5, 0, 2, 3), (2, 0.0, 8.0, 4.0, 0, 1, 0)]
    )
    for profile_name in ("date_formats", "sign_by_type", "value_counts"):
        assert to_multiset(
            profiles.read(profile_name).select("id").distinct()
        ) == to_multiset([[2]])


def test_sample_file_profiles_match_per_file_statistics(spark, data_root):
    expected = [
        (listing, file["file_id"], *stats)
        for listing in queries.LISTINGS
        for file in pq.read_table(f"{data_root}/sf0.01/{listing}.parquet").to_pylist()
        if re.fullmatch(r"movimientos_dia_T[0-9]*\.parquet", file["file_name"])
        for stats in expected_column_profiles(file["content"])
    ]
    assert to_multiset(
        queries.profile_landing_files(spark, f"{data_root}/sf0.01").drop("column_type")
    ) == to_multiset(expected)
