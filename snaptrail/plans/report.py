"""Publish reports for a store and run the daily load-and-report job."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from snaptrail.operators import reports, timeline
from snaptrail.operators.staging import count_flags
from snaptrail.outcomes import COUNT_COLUMNS
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.publication import DatasetVersion, VersionedDataset
from snaptrail.sources.store import Store, StoreState

# Every report has a ``position`` column. The first of its other columns is the row label.
Report = Callable[[StoreState], DataFrame]


def snapshots_loaded(state: StoreState) -> DataFrame:
    return _with_snapshot_position(
        state.ledger().select("snapshot_id", "file_name", "row_count"), state.loaded
    )


def change_summary(state: StoreState) -> DataFrame:
    return _with_snapshot_position(
        state.summaries().select("snapshot_id", "row_count", *COUNT_COLUMNS),
        state.loaded,
    )


def quality_by_snapshot(state: StoreState) -> DataFrame:
    non_empty_commits = [commit for commit in state.loaded if commit["row_count"]]
    return _with_snapshot_position(
        count_flags(state.staged(), state.store.feed), non_empty_commits
    )


CURRENT_STATE_REPORTS: dict[str, Report] = {
    "sign_by_direction": lambda state: reports.sign_by_direction(state.current()),
    "volume_by_product": lambda state: reports.volume_by_product(state.current()),
    "volume_by_fund": lambda state: reports.volume_by_fund(state.current()),
    "entity_share": lambda state: reports.entity_share(state.current()),
    "latest_dates": lambda state: reports.latest_dates(state.current()),
}
INSIGHT_REPORTS: dict[str, Report] = {
    "snapshots_loaded": snapshots_loaded,
    "change_summary": change_summary,
    "quality_by_snapshot": quality_by_snapshot,
    **CURRENT_STATE_REPORTS,
}


def publish_reports(
    store: Store,
    output: VersionedDataset,
    named_reports: Mapping[str, Report] = INSIGHT_REPORTS,
) -> DatasetVersion:
    """Atomically replace the published reports, computing all of them from the same committed snapshots.

    The ``generated`` table records the generation time and the latest snapshot included. To add a
    report, pass ``INSIGHT_REPORTS | {"name": function}``.
    """
    state = store.read()
    metadata = {"generated_at": datetime.now(), "through_snapshot_id": state.head}
    metadata_types = {"generated_at": "timestamp_ntz", "through_snapshot_id": "bigint"}
    with output.new_edition() as version:
        version.write_all(
            {name: partial(report, state) for name, report in named_reports.items()}
        )
        version.write(
            "generated", create_literal_df(store.spark, metadata_types, [metadata])
        )
    return version


def load_and_report(
    store: Store,
    load: Callable[[Store], object],
    output: VersionedDataset,
    named_reports: Mapping[str, Report] = CURRENT_STATE_REPORTS,
) -> DataFrame:
    """Run a load and republish the reports only if it fully commits. Return the new snapshots' summaries."""
    previous_state = store.read()
    load(store)
    publish_reports(store, output, named_reports)
    summaries = store.read().summaries()
    return (
        summaries
        if previous_state.head is None
        else summaries.where(f"snapshot_id > {previous_state.head}")
    )


def unpivot_reports(version: DatasetVersion, names: Iterable[str]) -> DataFrame:
    """Unpivot published reports into one long-format table: section, position, label, metric and value."""
    return reduce(
        DataFrame.unionByName,
        [_unpivot_report(name, version.read(name)) for name in names],
    )


def _unpivot_report(section: str, report: DataFrame) -> DataFrame:
    label_field, *other_fields = [
        field for field in report.schema if field.name != "position"
    ]
    metrics = [
        field.name for field in other_fields if isinstance(field.dataType, NumericType)
    ]
    stack_args = ", ".join(
        f"'{name}', CAST(`{name}` AS decimal(38,1))" for name in metrics
    )
    return report.selectExpr(
        f"'{section}' AS section",
        "position",
        f"string(`{label_field.name}`) AS label",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


def _with_snapshot_position(df: DataFrame, commits: Iterable[Mapping]) -> DataFrame:
    snapshot_ids_sql = timeline.to_sql_array(
        [commit["snapshot_id"] for commit in commits]
    )
    return df.selectExpr(
        "*", f"array_position({snapshot_ids_sql}, snapshot_id) AS position"
    )
