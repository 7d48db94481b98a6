from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from snaptrail.functions.hashing import fingerprint
from snaptrail.movements import MOVEMENTS
from snaptrail.operators.staging import key_fingerprint, stage
from snaptrail.sources.frames import create_literal_df
from tests.support import executed_plan, movement, make_raw_df

# The irregular formats below are synthetic test data.
CASES = {
    "id_cliente": {"  a 1 ": "a 1", "\tA ": "\tA ", "   ": "", None: None},
    "date": {
        "2024-03-05": date(2024, 3, 5),
        " 16/09/2024 ": date(2024, 9, 16),
        "2024-3-5": date(2024, 3, 5),
        "5/3/2024": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "29/02/2023",
                "09/16/2024",
                "0000-01-01",
                "1/1/0000",
                "5/3/24",
                "2024/03/05",
                "2024-03",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-03-05\n",
                "\t2024-03-05",
                "2024-03-05 10:00:00",
                "２０２４-03-05",
                "",
                None,
            ]
        ),
    },
    "type": {
        **dict.fromkeys([" IN ", "Entrada"], "ENTRADA"),
        **dict.fromkeys(["OUT", "salida"], "SALIDA"),
        **dict.fromkeys(["salida\t", None]),
    },
    "fund": {
        "  renta \t\nFIJA ": "Renta Fija",
        "CONSERVADOR": "Conservador",
        "renta fija": None,
        "Otro": None,
    },
    "amount": {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        -0.004: Decimal("0.00"),
        9999999999999998.0: Decimal("9999999999999998.00"),
        **dict.fromkeys([float("nan"), float("inf"), float("-inf"), None]),
    },
}


def staged(spark, rows):
    return stage(make_raw_df(spark, {0: rows}), MOVEMENTS).orderBy("row_no").collect()


@pytest.mark.parametrize("source", CASES)
def test_values_are_standardized_or_null(spark, source):
    rows = staged(spark, [movement(**{source: value}) for value in CASES[source]])
    assert [row[MOVEMENTS.field_from(source).name] for row in rows] == list(
        CASES[source].values()
    )


def test_quality_flags_reflect_cleaned_values(spark):
    cases = [
        (movement(), []),
        (
            movement(
                id_cliente=None, product=None, description=" ", commercial_name=""
            ),
            [],
        ),
        (movement(amount=-50.0), ["negative_amount"]),
        (movement(amount=-0.004), ["zero_amount"]),
        (movement(amount=float("nan")), ["null_amount"]),
        (
            movement(date="x", type="x", fund="x"),
            ["invalid_date", "unknown_direction", "unknown_fund"],
        ),
        (
            movement(description=None, commercial_name=None),
            ["null_description", "null_entity"],
        ),
    ]
    for row, (_, expected_flags) in zip(
        staged(spark, [raw for raw, _ in cases]), cases, strict=True
    ):
        assert [row[f"flag_{name}"] for name in MOVEMENTS.flags] == [
            name in expected_flags for name in MOVEMENTS.flags
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_overflow_fails_job(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="does not fit"):
        staged(spark, [movement(amount=1e16)])


def test_fingerprints_depend_on_cleaned_content_and_key(spark):
    reformatted = movement(
        type=" IN", date="5/3/2024", fund="BALANCEADO", amount=100.001
    )
    rows = [movement(), reformatted, movement(description="x"), movement(product="x")]
    base, equivalent, corrected, key_changed = staged(spark, rows)
    assert (equivalent.key_hash, equivalent.content_hash) == (
        base.key_hash,
        base.content_hash,
    )
    assert (
        corrected.key_hash == base.key_hash
        and corrected.content_hash != base.content_hash
    )
    assert (
        key_changed.key_hash != base.key_hash
        and key_changed.content_hash != base.content_hash
    )


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    values = [None, "", "null", "a", "b", "ab"]
    pairs_df = create_literal_df(
        spark,
        {"x": "string", "y": "string"},
        [{"x": x, "y": y} for x in values for y in values],
    )
    assert (
        pairs_df.select(fingerprint(["x", "y"])).distinct().count() == len(values) ** 2
    )


def test_staging_plan_has_no_shuffle_or_python_udf(spark, data_root):
    plan = executed_plan(
        stage(
            spark.read.parquet(f"{data_root}/sf0.001/raw_movements.parquet"), MOVEMENTS
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("key", [[], ["client_id", "row_no"]])
def test_key_must_be_nonempty_subset_of_content_columns(key):
    with pytest.raises(ValueError, match="candidate key"):
        key_fingerprint(MOVEMENTS, key)


def test_feed_rejects_missing_key_and_duplicate_or_reserved_names():
    with pytest.raises(ValueError, match="candidate key"):
        replace(
            MOVEMENTS,
            fields=tuple(
                replace(field, correctable=True) for field in MOVEMENTS.fields
            ),
        )
    with pytest.raises(ValueError, match="repeat"):
        replace(MOVEMENTS, fields=MOVEMENTS.fields * 2)
    with pytest.raises(ValueError, match="reserved"):
        replace(MOVEMENTS, fields=(replace(MOVEMENTS.fields[0], name="version"),))
