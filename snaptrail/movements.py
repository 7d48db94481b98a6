"""Feed definitions for financial movements, with and without a transaction id."""

from dataclasses import replace
from functools import partial

from pyspark.sql.functions import trim

from snaptrail.feed import Feed, Field
from snaptrail.functions.cleaning import (
    map_synonyms,
    match_catalog,
    overflows,
    parse_date,
    to_money,
)

INFLOW = "ENTRADA"
OUTFLOW = "SALIDA"

# Maps lowercase source values to the canonical direction.
DIRECTION_SYNONYMS = {
    "entrada": INFLOW,
    "in": INFLOW,
    "salida": OUTFLOW,
    "out": OUTFLOW,
}

# Canonical names of the valid funds.
FUNDS = (
    "Balanceado",
    "Conservador",
    "Crecimiento",
    "Internacional",
    "Mercado Monetario",
    "Renta Fija",
    "Renta Variable",
)

# Report label for movements with no institution.
NO_ENTITY = "Sin entidad"

MOVEMENTS = Feed(
    file_prefix="movimientos_dia_T",
    fields=(
        Field("id_cliente", "string", "client_id", "string", trim),
        Field("date", "string", "movement_date", "date", parse_date),
        Field("product", "string", "product", "string", trim),
        Field(
            "type",
            "string",
            "direction",
            "string",
            partial(map_synonyms, synonyms=DIRECTION_SYNONYMS),
        ),
        Field("fund", "string", "fund", "string", partial(match_catalog, names=FUNDS)),
        Field(
            "amount",
            "double",
            "amount",
            "decimal(18,2)",
            to_money,
            correctable=True,
            fails_on=overflows,
        ),
        Field("description", "string", "description", "string", trim, correctable=True),
        Field("commercial_name", "string", "entity", "string", trim),
    ),
    flags={
        "invalid_date": "movement_date IS NULL",
        "unknown_direction": "direction IS NULL",
        "unknown_fund": "fund IS NULL",
        "null_amount": "amount IS NULL",
        "negative_amount": "amount < 0",
        "zero_amount": "amount = 0",
        "null_description": "description IS NULL",
        "null_entity": "entity IS NULL",
    },
)

TAGGED_MOVEMENTS = replace(MOVEMENTS, source_id="txn_id")

# For stores created before the source started sending transaction ids. Existing records keep their ids.
TRANSACTION_ID = Field(
    "txn_id", "bigint", "txn_id", "bigint", lambda value: value, identifying=True
)
IDENTIFIED_MOVEMENTS = replace(MOVEMENTS, fields=(TRANSACTION_ID, *MOVEMENTS.fields))
