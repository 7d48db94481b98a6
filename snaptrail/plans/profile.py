"""Data profiling jobs for exploring raw movement snapshots before a store exists."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from snaptrail.movements import MOVEMENTS
from snaptrail.operators import file_profiles, profiling
from snaptrail.operators.profiling import compute_base_stats
from snaptrail.session import run_concurrently
from snaptrail.sources import scratch
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.parquet_bytes import UNREADABLE, read_cells
from snaptrail.sources.publication import DatasetVersion, VersionedDataset
from snaptrail.sources.snapshot_folder import SnapshotFolder

log = logging.getLogger(__name__)

SOURCE_COLUMNS = list(MOVEMENTS.source_types)
CATEGORICAL_COLUMNS = ["type", "fund", "product"]


def overview(raw: DataFrame) -> DataFrame:
    """Profile each snapshot's volume and duplicates, and check whether the client id is a unique key."""
    renames = {"distinct_values": "distinct_clients", "is_unique": "client_is_unique"}
    renames |= {
        f"{stat}_per_value": f"{stat}_per_client" for stat in ("min", "mean", "max")
    }
    return profiling.profile_volume(
        raw, SOURCE_COLUMNS, "id_cliente"
    ).withColumnsRenamed(renames)


example_client = partial(profiling.drill_down, column="id_cliente", order_by="date")

ROW_PROFILES = {
    "overview": overview,
    "example_client": example_client,
    "preview": profiling.preview,
}
BASE_STATS_PROFILES = {
    "value_counts": partial(profiling.value_counts, columns=CATEGORICAL_COLUMNS),
    "sign_by_type": partial(profiling.count_signs_by, by="type"),
    "date_formats": partial(
        profiling.count_text_patterns,
        column="date",
        shapes=profiling.DATE_SHAPES,
        name="date_format",
    ),
    "amounts": partial(profiling.number_profile, name="amount"),
    "null_counts": partial(profiling.null_counts, columns=SOURCE_COLUMNS),
}
PROFILES = [*ROW_PROFILES, *BASE_STATS_PROFILES]
# Keep a profile row only if the columns it depends on are in its snapshot's ``suitable`` array.
APPLICABILITY_FILTERS = {
    "value_counts": "array_contains(suitable, column_name)",
    "sign_by_type": "array_contains(suitable, 'type') AND array_contains(suitable, 'amount')",
    "date_formats": "array_contains(suitable, 'date')",
    "amounts": "array_contains(suitable, 'amount')",
}


def null_counts(raw: DataFrame) -> DataFrame:
    return BASE_STATS_PROFILES["null_counts"](
        compute_base_stats(raw, nullable=SOURCE_COLUMNS)
    )


def value_counts(raw: DataFrame) -> DataFrame:
    return BASE_STATS_PROFILES["value_counts"](
        compute_base_stats(raw, CATEGORICAL_COLUMNS)
    )


def date_formats(raw: DataFrame) -> DataFrame:
    return BASE_STATS_PROFILES["date_formats"](compute_base_stats(raw, ["date"]))


def amounts(raw: DataFrame) -> DataFrame:
    return BASE_STATS_PROFILES["amounts"](compute_base_stats(raw, number="amount"))


def sign_by_type(raw: DataFrame) -> DataFrame:
    return BASE_STATS_PROFILES["sign_by_type"](
        compute_base_stats(raw, ["type"], "amount")
    )


def publish_profiles(raw: DataFrame, output: VersionedDataset) -> DatasetVersion:
    """Publish a table for each of ``PROFILES``, plus a ``columns`` table with the input schema."""
    return _publish(
        raw,
        profiling.describe_columns(raw.sparkSession, {None: raw.dtypes}).drop(
            "snapshot_id"
        ),
        output,
    )


def profile_folder(folder: SnapshotFolder, output: VersionedDataset) -> DatasetVersion:
    """Profile snapshot files, including those a load would reject. If files share a snapshot id, use the first.

    ``columns`` lists each snapshot's schema or marks it as unreadable. Columns with unexpected types
    are cast where possible, and each profile skips snapshots that lack its required columns.
    """
    file_names = {
        snapshot_id: name for name, snapshot_id in reversed(folder.discover().items())
    }
    if not file_names:
        raise FileNotFoundError(f"No snapshot files in {folder.path}")
    schemas = dict(
        zip(
            file_names,
            run_concurrently(
                folder.spark, partial(_read_file_schema, folder), file_names.values()
            ),
        )
    )
    snapshots_by_schema = defaultdict(dict)
    for snapshot_id, columns in schemas.items():
        if known_schema := tuple(
            (name, type_) for name, type_ in columns if name in SOURCE_COLUMNS
        ):
            snapshots_by_schema[known_schema][file_names[snapshot_id]] = snapshot_id

    def read_and_cast(
        types: Mapping[str, str], snapshots: Mapping[str, int]
    ) -> DataFrame:
        cast_columns = [
            (col(name).cast("string") if name in types else lit(None))
            .try_cast(type_)
            .alias(name)
            for name, type_ in MOVEMENTS.source_types.items()
        ]
        return folder.read(snapshots, types).select(
            "snapshot_id", "row_no", *cast_columns
        )

    suitable_rows = [
        {"snapshot_id": snapshot_id, "suitable": list(dict(columns))}
        for snapshot_id, columns in schemas.items()
    ]
    suitable_df = create_literal_df(
        folder.spark,
        {"snapshot_id": "bigint", "suitable": "array<string>"},
        suitable_rows,
    )
    with scratch.scope():
        dfs = [
            read_and_cast(dict(known_schema), snapshots)
            for known_schema, snapshots in snapshots_by_schema.items()
        ]
        raw = reduce(
            DataFrame.union, dfs, create_literal_df(folder.spark, MOVEMENTS.raw_types)
        )
        return _publish(
            raw, profiling.describe_columns(folder.spark, schemas), output, suitable_df
        )


def profile_files(
    files: DataFrame, file_key: Sequence[str], output: VersionedDataset
) -> DatasetVersion:
    """Profile a table of Parquet files independently, each with its own schema. A bad file never fails the job.

    ``file_key`` lists the columns that identify a file, and ``content`` holds its bytes. Writes
    per-column statistics to ``columns``, each file's first rows as strings to ``preview``, and the
    value, date, amount and sign profiles for files that have suitable columns.
    """
    with scratch.scope(), output.new_edition() as version:
        cells = scratch.save(read_cells(files, file_key)).frame
        columns = cells.where("row_no IS NULL").drop("row_no", "cells")
        rows = cells.where("row_no IS NOT NULL")
        # Treat each file as a separate snapshot.
        raw = file_profiles.extract_known_columns(
            columns, rows, file_key, MOVEMENTS.source_types
        )
        raw = raw.withColumn("snapshot_id", struct(*file_key))
        profiles = _build_base_stats_profiles(
            raw, scratch.save(raw.select("snapshot_id", "suitable").distinct()).frame
        )
        tables = {
            name: partial(_expand_file_key, profiles[name])
            for name in APPLICABILITY_FILTERS
        }
        tables["columns"] = partial(
            file_profiles.compute_column_stats, columns, rows, file_key
        )
        tables["preview"] = lambda: rows.where("row_no < 5").select(
            *file_key, "row_no", "cells"
        )
        version.write_all(tables)
    return version


def _publish(
    raw: DataFrame,
    columns: DataFrame,
    output: VersionedDataset,
    suitable_df: DataFrame | None = None,
) -> DatasetVersion:
    def write_base_stats_profiles() -> None:
        with scratch.scope():
            version.write_all(_build_base_stats_profiles(raw, suitable_df))

    def write_row_profiles_and_schema() -> None:
        tables = {name: partial(profile, raw) for name, profile in ROW_PROFILES.items()}
        version.write_all(tables | {"columns": lambda: columns})

    with output.new_edition() as version:
        run_concurrently(
            raw.sparkSession,
            lambda write: write(),
            [write_base_stats_profiles, write_row_profiles_and_schema],
        )
    return version


def _build_base_stats_profiles(
    raw: DataFrame, suitable_df: DataFrame | None
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of ``BASE_STATS_PROFILES``, all sharing a single scan of ``raw``."""
    base_stats = scratch.save(
        compute_base_stats(
            raw, [*CATEGORICAL_COLUMNS, "date"], "amount", SOURCE_COLUMNS
        )
    ).frame

    def build_profile(name: str) -> DataFrame:
        profile_df = BASE_STATS_PROFILES[name](base_stats)
        if suitable_df is None or name not in APPLICABILITY_FILTERS:
            return profile_df
        return (
            profile_df.join(suitable_df, "snapshot_id")
            .where(APPLICABILITY_FILTERS[name])
            .drop("suitable")
        )

    return {name: partial(build_profile, name) for name in BASE_STATS_PROFILES}


def _expand_file_key(build_profile: Callable[[], DataFrame]) -> DataFrame:
    return build_profile().select("snapshot_id.*", "*").drop("snapshot_id")


def _read_file_schema(
    folder: SnapshotFolder, name: str
) -> list[tuple[str | None, str]]:
    try:
        return folder.as_delivered([name]).dtypes
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "%s has no readable schema: %s", name, str(error).partition("\n")[0]
        )
        return [(None, UNREADABLE)]
