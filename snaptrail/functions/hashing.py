"""Row fingerprints, used to shuffle 16 bytes instead of a full row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lower, lpad

FINGERPRINT_FIELDS = ("high", "low")
FINGERPRINT_TYPE = "struct<high:bigint,low:bigint>"


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the column values as a struct of two bigints.

    Null hashes differently from any value and from a null in another column, and column boundaries
    are preserved. Among a trillion distinct rows, the probability of any collision is about 1e-15.
    """
    return expr(
        f"struct({seeded_hash_sql(columns, 1)} AS high, {seeded_hash_sql(columns, 2)} AS low)"
    )


def fingerprint_to_hex(name: str) -> Column:
    """Format a fingerprint column as 32 hexadecimal digits."""
    return concat(
        *(
            lpad(lower(F.hex(f"{name}.{field}")), 16, "0")
            for field in FINGERPRINT_FIELDS
        )
    )


def short_fingerprint(columns: Sequence[str]) -> Column:
    """Return the high 64 bits of :func:`fingerprint` as a bigint, which is sufficient for sketches."""
    return expr(seeded_hash_sql(columns, 1))


def seeded_hash_sql(columns: Sequence[str], seed: int) -> str:
    """Build the SQL for a 64-bit hash. Different seeds give independent hashes."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    arguments = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return f"xxhash64({seed}, {arguments})"
