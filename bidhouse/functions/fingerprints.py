"""Row hashing, for cases where shuffling or storing full rows would be wasteful."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """Return the SHA-256 hash of all columns. Nulls are treated as equal, as are NaNs."""

    def normalize_column(name: str, dtype: str) -> Column:
        # JSON would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
        if dtype == "timestamp":
            return F.unix_micros(name)
        return F.col(name) + 0.0 if dtype == "double" else F.col(name)

    values = F.struct(
        *(normalize_column(name, dtype).alias(name) for name, dtype in df.dtypes)
    )
    return F.unhex(F.sha2(F.to_json(values), 256))
