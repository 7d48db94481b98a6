"""Feed definitions: source schemas and cleaning rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from snaptrail.functions.hashing import FINGERPRINT_TYPE

VERSION_TYPES = {"version": "int"}
VALIDITY_TYPES = {
    "valid_from": "bigint",
    "source_row": "bigint",
    "open_reason": "string",
    "valid_to": "bigint",
    "close_reason": "string",
    "is_current": "boolean",
}
ROW_TYPES = {"snapshot_id": "bigint", "row_no": "bigint"}
FINGERPRINT_TYPES = {"content_hash": FINGERPRINT_TYPE, "key_hash": FINGERPRINT_TYPE}
# The store's metadata columns, which cannot be used as field names.
RESERVED_NAMES = {
    *ROW_TYPES,
    *FINGERPRINT_TYPES,
    *VERSION_TYPES,
    *VALIDITY_TYPES,
    "record_id",
    "load_id",
    "part",
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {type_}" for name, type_ in types.items())


@dataclass(frozen=True)
class Field:
    """A business field, mapping a source column to a cleaned target column.

    A ``correctable`` field may change without changing the record's identity. All other fields
    form the candidate key, which is used to infer corrections. If cleaning can fail the job,
    ``fails_on`` is the failure condition, so that the file can be rejected up front.
    A non-null ``identifying`` field serves as the entire key.
    """

    source: str
    source_type: str
    name: str
    type: str
    clean: Callable[[Column], Column]
    correctable: bool = False
    fails_on: Callable[[Column], Column] | None = None
    identifying: bool = False


@dataclass(frozen=True)
class Feed:
    """A source of full snapshots, delivered as ``<file_prefix><number>.parquet``.

    ``flags`` maps each data quality flag to a SQL predicate over the cleaned values.
    ``source_id`` names the source's bigint id column, if it has one; setting it disables inference.
    """

    file_prefix: str
    fields: tuple[Field, ...]
    flags: Mapping[str, str]
    source_id: str | None = None

    def __post_init__(self):
        if len(set(self.values)) < len(self.fields):
            raise ValueError(f"Field names repeat: {self.values}")
        if conflicts := RESERVED_NAMES.intersection(self.values):
            raise ValueError(f"These field names are reserved: {sorted(conflicts)}")
        if not self.key:
            raise ValueError(
                "A feed needs a field that is not correctable, to form its candidate key"
            )

    def file_name(self, snapshot_id: int) -> str:
        return f"{self.file_prefix}{snapshot_id}.parquet"

    def field_from(self, source: str) -> Field:
        return {field.source: field for field in self.fields}[source]

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.fields if not field.correctable]

    @property
    def correctable(self) -> list[str]:
        return [field.name for field in self.fields if field.correctable]

    @property
    def identifying(self) -> list[str]:
        return [field.name for field in self.fields if field.identifying]

    @property
    def flag_columns(self) -> list[str]:
        return [f"flag_{name}" for name in self.flags]

    @property
    def record_id(self) -> str:
        """The column that identifies a record in the history."""
        return self.source_id or "record_id"

    @property
    def required_columns(self) -> list[str]:
        """The non-nullable columns of the history table."""
        return [
            self.record_id,
            "version",
            "valid_from",
            "source_row",
            "open_reason",
            "is_current",
        ]

    @property
    def source_types(self) -> dict[str, str]:
        return self._id_types | {
            field.source: field.source_type for field in self.fields
        }

    @property
    def value_types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def raw_types(self) -> dict[str, str]:
        return ROW_TYPES | self.source_types

    @property
    def staged_types(self) -> dict[str, str]:
        flag_types = dict.fromkeys(self.flag_columns, "boolean")
        return (
            ROW_TYPES
            | self._id_types
            | self.value_types
            | flag_types
            | FINGERPRINT_TYPES
        )

    @property
    def history_types(self) -> dict[str, str]:
        return (
            {self.record_id: "bigint"}
            | VERSION_TYPES
            | self.value_types
            | VALIDITY_TYPES
        )

    @property
    def _id_types(self) -> dict[str, str]:
        return {self.source_id: "bigint"} if self.source_id else {}
