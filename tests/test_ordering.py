import pytest
from pyspark.sql.functions import lit, udf

from snaptrail.operators.ordering import sort_rows
from snaptrail.operators.skew import TASK_ROWS_SETTING
from snaptrail.sources.frames import create_literal_df
from snaptrail.sources.snapshot_folder import SnapshotFolder
from tests.support import BASE_MOVEMENT, to_multiset


def test_snapshot_write_sorts_rows_and_evaluates_values_once(spark, inbox, configure):
    configure({TASK_ROWS_SETTING: "200"})
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def amount_udf(row_no):
        udf_calls.add(1)
        return float(row_no)

    columns = {name: lit(value) for name, value in BASE_MOVEMENT.items()} | {
        "amount": amount_udf("row_no")
    }
    df = spark.range(500).selectExpr("id * 7 % 500 AS row_no").withColumns(columns)
    folder = SnapshotFolder(spark, str(inbox))
    name = folder.write(1, df, ["row_no"])
    assert udf_calls.value == 500
    assert len(list((inbox / name).glob("*.parquet"))) == 5
    assert to_multiset(
        folder.read({name: 1}).select("row_no", "amount")
    ) == to_multiset((row_no, row_no) for row_no in range(500))


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [None] * 3,
        [5] * 9,
        [2**63 - 1, None, 2**63 - 2, -(2**63), 0, 0, -7],
        range(500, 0, -1),
        range(600, 0, -1),
    ],
)
def test_sort_rows_matches_order_by_for_bigint_values(spark, configure, numbers):
    configure({TASK_ROWS_SETTING: "2"})
    df = create_literal_df(
        spark, {"number": "bigint"}, [{"number": number} for number in numbers]
    )
    assert sort_rows(df, ["number"]).collect() == df.orderBy("number").collect()
