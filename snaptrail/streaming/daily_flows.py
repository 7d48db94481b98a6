"""Running inflow and outflow totals per snapshot and business date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snaptrail.functions.measures import TOTAL_TYPE, counts, flow_totals, alias_columns
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.staging import clean
from snaptrail.streaming import batches

KEY = ["snapshot_id", "movement_date"]
TOTAL_TYPES = {
    "snapshot_id": "bigint",
    "movement_date": "date",
    "movements": "bigint",
    "without_amount": "bigint",
    "inflow_total": TOTAL_TYPE,
    "outflow_total": TOTAL_TYPE,
}


@dataclass(frozen=True)
class DailyFlowsStream:
    """Updates a totals table after each micro-batch.

    There is no watermark, so late rows are always counted. The state is one row per snapshot and
    date, so it grows over time rather than with data volume.
    """

    spark: SparkSession
    path: str

    def start(
        self, raw: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        agg_exprs = [
            *counts(movements="true", without_amount="amount IS NULL"),
            *alias_columns(flow_totals()),
        ]
        totals_df = clean(raw, MOVEMENTS).groupBy(*KEY).agg(*agg_exprs)
        return [
            batches.start_aggregation_stream(
                totals_df, self._table, f"{self.path}/progress", interval
            )
        ]

    def totals(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> batches.BatchTable:
        # A group's movement count only increases, so the row with the highest count is the latest.
        return batches.BatchTable(
            self.spark, f"{self.path}/totals", TOTAL_TYPES, key=KEY, rank="movements"
        )
