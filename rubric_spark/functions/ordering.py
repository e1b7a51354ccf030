"""Integer sort keys, which allow split boundaries to be found by counting instead of sorting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

SHUFFLE_KEY_BITS = 60
_NULLS_LAST_KEY = 2**63 - 1


def shuffle_key(value: Column, seed: int) -> Column:
    """Return a pseudo-random sort key: the first 60 bits of the MD5 hash of ``<seed>:<value>``.

    The key depends only on the value and the seed, so it can be recomputed in any database for auditing.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), value.cast("string")))
    return F.conv(F.substring(digest, 1, SHUFFLE_KEY_BITS // 4), 16, 10).cast("long")


def time_key(time_col: Column, data_type: DataType) -> Column:
    """Return a sort key in epoch microseconds, with nulls last. The key is independent of the session time zone."""
    if isinstance(data_type, IntegralType):
        key = time_col
    elif isinstance(data_type, TimestampType):
        key = F.unix_micros(time_col)
    elif isinstance(data_type, TimestampNTZType | DateType | StringType):
        elapsed = time_col.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast(
            "timestamp_ntz"
        )
        key = elapsed.cast("decimal(20,6)") * 1_000_000
    else:
        raise TypeError(
            f"Cannot order chronologically by a column of type {data_type.simpleString()}"
        )
    return F.coalesce(key.cast("long"), F.lit(_NULLS_LAST_KEY))
