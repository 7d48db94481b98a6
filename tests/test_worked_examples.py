"""Test reports and profiles on small datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from snaptrail.movements import MOVEMENTS
from snaptrail.queries import reports
from snaptrail.sources.frames import create_literal_df
from tests.support import movement, make_raw_df

NAN = float("nan")

# Day of March, product, direction, fund, amount and institution of each current movement.
CURRENT = [
    (1, "A", "ENTRADA", "Renta Fija", "1.25", "Uno"),
    (2, "A", "ENTRADA", "Renta Fija", "1.25", "Uno"),
    (2, "A", "SALIDA", None, "-0.50", None),
    (3, "B", "SALIDA", None, "0.00", None),
    (None, "B", None, "Balanceado", "9.00", "Sin entidad"),
    *[(day, None, "ENTRADA", "Balanceado", None, "Dos") for day in (4, 5)],
    *[(day, "C", "SALIDA", "Crecimiento", "1.00", "Tres") for day in range(5, 14)],
]
RAW = {
    4: [
        movement(id_cliente="b", date="05/03/2024", amount=0.01),
        movement(id_cliente="b", date="2024-03-04", amount=0.0),
        movement(id_cliente="b", date="2024-03-04", amount=-0.0),
        movement(id_cliente="b ", date=" 2024-03-04", type="IN", amount=NAN),
        movement(id_cliente=None, date=None, type=None, fund=None, amount=None),
        movement(id_cliente="a", date="2024-03-04\n", type="IN", amount=-0.03),
        movement(id_cliente="b", date=None, type=None, amount=float("inf")),
    ],
    6: [movement(id_cliente="a", amount=None)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked-examples")
    current_versions = [
        {
            "record_id": record_id,
            "version": 1,
            "is_current": True,
            "movement_date": day and date(2024, 3, day),
        }
        | {"product": product, "direction": direction, "fund": fund, "entity": entity}
        | {"amount": amount and Decimal(amount)}
        for record_id, (day, product, direction, fund, amount, entity) in enumerate(
            CURRENT
        )
    ]
    closed_version = current_versions[0] | {
        "record_id": 99,
        "is_current": False,
        "movement_date": date(2024, 4, 1),
    }
    history_df = create_literal_df(
        spark, MOVEMENTS.history_types, [*current_versions, closed_version]
    )
    history_df.write.parquet(f"{folder}/movement_history.parquet")
    make_raw_df(spark, RAW).write.parquet(f"{folder}/raw_movements.parquet")
    return str(folder)


def collect_ordered_rows(df):
    return [tuple(row) for row in df.orderBy("position").drop("position").collect()]


def test_sign_by_direction_excludes_null_amounts_and_sorts_null_direction_last(
    spark, tables
):
    expected = [("ENTRADA", 0, 2, 0), ("SALIDA", 1, 9, 1), (None, 0, 1, 0)]
    assert collect_ordered_rows(reports.sign_by_direction(spark, tables)) == expected


def test_volume_by_product_sums_then_rounds_half_away_from_zero(spark, tables):
    assert collect_ordered_rows(reports.volume_by_product(spark, tables)) == [
        ("C", 9, None, 9, 0),
        ("A", 3, 3, -1, 0),
        ("B", 2, None, 0, 0),
        (None, 2, None, None, 2),
    ]


def test_volume_by_fund_breaks_count_ties_by_name_with_nulls_last(spark, tables):
    assert collect_ordered_rows(reports.volume_by_fund(spark, tables)) == [
        ("Crecimiento", 9, None, 9),
        ("Balanceado", 3, None, None),
        ("Renta Fija", 2, 3, None),
        (None, 2, None, -1),
    ]


def test_entity_share_separates_nulls_from_literal_placeholder_and_rounds_half_up(
    spark, tables
):
    assert collect_ordered_rows(reports.entity_share(spark, tables)) == [
        ("Tres", 9, 56.3),
        ("Dos", 2, 12.5),
        ("Uno", 2, 12.5),
        ("Sin entidad", 2, 12.5),
        ("Sin entidad", 1, 6.3),
    ]


def test_latest_dates_returns_ten_most_recent_dates_with_movements(spark, tables):
    expected = [(date(2024, 3, day), 2 if day == 5 else 1) for day in range(13, 3, -1)]
    assert collect_ordered_rows(reports.latest_dates(spark, tables)) == expected
