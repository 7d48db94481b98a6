"""Small synthetic versions of all input tables, covering the edge cases their constraints allow."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaptrail.feed import to_ddl
from snaptrail.movements import MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.sources.store import LEDGER_TYPES
from snaptrail.streaming.file_admission import FILE_TYPES

RAW_VALUE_CHOICES = {
    "id_cliente": ["A", " A ", "a", "B", "C", "", "null", None],
    "date": [
        "2024-01-31",
        "31/01/2024",
        "2/1/2024",
        "3/3/2024",
        "01/31/2024",
        "31/31/2024",
        "0001-01-01",
        "x\n",
        None,
    ],
    "product": ["Ahorro", "ahorro", "Ahorro ", 'a"b', "é", "é", "￿", "😀", "", None],
    "type": ["in", "SALIDA", " Out ", "salida\t", "", None],
    "fund": ["Renta Fija", " renta\t\nfija", "BALANCEADO", "otro", None],
    "amount": [
        10.0,
        10.004,
        1.005,
        25.5,
        -3.0,
        0.0,
        -0.0,
        0.001,
        1e12,
        float("nan"),
        float("-inf"),
        None,
    ],
    "description": ["Abono", "abono ", "COBRO 100%", "", None],
    "commercial_name": [
        "Banco Uno",
        "banco  uno",
        "Banco Una",
        "Banco Un",
        "Banco U😀",
        "Sin entidad",
        " ",
        None,
    ],
}
DAYS = [date(2024, 1, 31), date(2024, 2, 1), date(1, 1, 1), date(9999, 12, 31), None]
STORED_VALUE_CHOICES = {
    "client_id": ["A", "a", "B", "C", "", None],
    "movement_date": DAYS,
    "product": ["Ahorro", "￿", "😀", "", None],
    "direction": ["ENTRADA", "SALIDA", "entrada", None],
    "fund": ["Renta Fija", "Balanceado", None],
    "amount": [
        *map(Decimal, ["10.00", "0.50", "-2.50", "0.00", "9999999999999999.99"]),
        None,
    ],
    "description": ["Abono", "abono por COBRO 100%", "DÉBITO en caja", "", None],
    "entity": ["Banco Uno", "Sin entidad", "", None],
}
FILE_NAMES = [
    *(
        MOVEMENTS.file_name(suffix)
        for suffix in ["", "0", 1, "01", "001", 2, 3, 10, 2**63 - 1, 2**63, "-1", "١"]
    ),
    "old/movimientos_dia_T1.parquet",
    "movimientos_dia_T1.parquet\n",
    "Movimientos_dia_T1.parquet",
    ".parquet",
]
REQUEST_TYPES = {
    "request_id": "bigint",
    "client_id": "string",
    "snapshot_id": "bigint",
    "date_from": "date",
    "date_to": "date",
}
PHRASES = [
    "abono",
    " ABONO ",
    "cobro",
    "100%",
    "c.ja",
    "débito",
    "abono por cobro",
    "abono por caja",
    " ",
    None,
]


def write_edge_case_tables(folder, seed=0):
    """Write every input table to ``folder`` as Parquet. Requires an active Spark session to parse the DDL schemas."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    tables = {
        "raw_movements": (
            MOVEMENTS.raw_types,
            _generate_snapshots(rng, [3, 4, 5, 7, 8, 12, 62, 63, 64, 2**40]),
        ),
        "tagged_movements": (
            TAGGED_MOVEMENTS.raw_types,
            _generate_snapshots(rng, [0, 1, 5, 6]),
        ),
        "movement_history": (MOVEMENTS.history_types, history),
        "history_replica": (MOVEMENTS.history_types, _corrupt_history(rng, history)),
        "landing_files": (FILE_TYPES, _generate_files(rng)),
        "load_ledger": ({"folder": "string"} | LEDGER_TYPES, _generate_ledger(rng)),
        "statement_requests": (REQUEST_TYPES, _generate_requests(rng)),
        "change_notices": (
            {"snapshot_id": "bigint", "movement_date": "date"},
            [
                _sample_row(
                    rng, {"snapshot_id": [3, 12, 13, 64], "movement_date": DAYS}
                )
                for _ in range(25)
            ],
        ),
        "description_rules": (
            {"rule_id": "bigint", "phrase": "string", "expected_direction": "string"},
            [
                {
                    "rule_id": rule_id,
                    "phrase": phrase,
                    "expected_direction": rng.choice(["ENTRADA", "SALIDA", None]),
                }
                for rule_id, phrase in enumerate(PHRASES * 2)
            ],
        ),
    }
    for name, (types, rows) in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(types)))
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def _sample_row(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _sample_skewed_row(rng, choices):
    return {
        name: values[0] if rng.random() < 0.65 else rng.choice(values)
        for name, values in choices.items()
    }


def _mutate_one_column(rng, row, choices):
    name = rng.choice(list(choices))
    return row | {name: rng.choice(choices[name])}


def _generate_snapshots(rng, snapshot_ids):
    rows, current = [], []
    for snapshot_id in snapshot_ids:
        retained = rng.sample(current, len(current) * rng.choice([3, 9, 9]) // 10)
        current = [
            (
                _mutate_one_column(rng, row, RAW_VALUE_CHOICES)
                if rng.random() < 0.4
                else row
            )
            for row in retained
        ]
        new_count = 25 if rows else 150
        txn_ids = [None] * 9 + [*range(150)]
        current += [
            _sample_skewed_row(rng, RAW_VALUE_CHOICES) | {"txn_id": rng.choice(txn_ids)}
            for _ in range(new_count)
        ]
        row_numbers = rng.sample(range(1 << 40), len(current))
        rows += [
            row | {"snapshot_id": snapshot_id, "row_no": row_no}
            for row, row_no in zip(current, row_numbers)
        ]
    return rows


def _generate_history(rng):
    faults = {
        "valid_to": [None, 1, 5, 9],
        "close_reason": [None, "deleted", "CORRECTED"],
        "is_current": [True, False],
    }
    rows = []
    for record_id in rng.sample(range(1, 900), 220):
        values = _sample_skewed_row(rng, STORED_VALUE_CHOICES)
        snapshot_ids = sorted(rng.sample(range(11), rng.randint(2, 4)))
        last_reason = rng.choice([None, None, "DELETED", "DELETED_AMBIGUOUS"])
        for version_no in range(1, len(snapshot_ids)):
            close_reason = (
                last_reason if version_no == len(snapshot_ids) - 1 else "CORRECTED"
            )
            version = values | {
                "record_id": record_id,
                "version": version_no,
                "valid_from": snapshot_ids[version_no - 1],
                "source_row": len(rows),
                "open_reason": (
                    rng.choice(["NEW", "NEW_AMBIGUOUS"])
                    if version_no == 1
                    else "CORRECTED"
                ),
                "valid_to": close_reason and snapshot_ids[version_no],
                "close_reason": close_reason,
                "is_current": close_reason is None,
            }
            rows.append(
                _mutate_one_column(rng, version, faults)
                if rng.random() < 0.25
                else version
            )
            values = _mutate_one_column(rng, values, STORED_VALUE_CHOICES)
    return rows


def _corrupt_history(rng, history):
    faults = dict.fromkeys(MOVEMENTS.history_types, [None]) | {
        "version": [None, 0, 2, 2**31 - 1, -(2**31)]
    }
    sampled_rows = rng.choices(history, k=len(history))
    return [
        _mutate_one_column(rng, row, faults) if rng.random() < 0.3 else row
        for row in sampled_rows
    ]


def _generate_files(rng):
    paths = [
        (f"feed {feed_no}", name)
        for feed_no in range(30)
        for name in rng.sample(FILE_NAMES, 7)
    ]
    paths += [("busy", MOVEMENTS.file_name(snapshot_id)) for snapshot_id in range(60)]
    arrival_times = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(5)]
    return [
        {"file_id": file_id, "folder": folder, "file_name": name}
        | _sample_row(
            rng, {"arrived_at": arrival_times, "content": [b"a", b"a", b"a", b""]}
        )
        for file_id, (folder, name) in enumerate(rng.sample(paths, len(paths)))
    ]


def _generate_ledger(rng):
    loads = [
        (f"feed {feed_no}", load)
        for feed_no in range(5, 35)
        for load in rng.sample(range(4), rng.randint(1, 4))
    ]
    loads += [("busy", load) for load in range(0, 120, 2)]
    return [
        {
            "folder": folder,
            "snapshot_id": snapshot_id,
            "file_name": MOVEMENTS.file_name(snapshot_id),
            "file_hash": hashlib.sha256(b"a").hexdigest(),
            "row_count": rng.choice([0, 3, 4, 4, 5, 9]),
            "processed_at": datetime(2024, 1, 1),
        }
        for folder, snapshot_id in loads
    ]


def _generate_requests(rng):
    choices = {
        "client_id": ["A", "A", "A", "B", "", "unknown", None],
        "snapshot_id": [None, None, -1, *range(13)],
        "date_from": [*DAYS, None, None],
        "date_to": [*DAYS, None, None],
    }
    return [
        {"request_id": request_id} | _sample_row(rng, choices)
        for request_id in range(300)
    ]
