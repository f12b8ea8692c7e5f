"""Type conversions for raw string columns from the feeds.

Invalid input returns null, regardless of the session's ANSI mode and time zone. IDs and timestamps
are validated with a regex before casting, because the cast alone is more permissive and is dozens
of times slower on an invalid ID.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidhouse.functions.times import ntz_to_utc_timestamp

INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++\s*+\z"
# yyyy-MM-dd HH:mm:ss, a dot and one to nine fractional digits. The cast validates field ranges.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,9}+\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def to_long(text: Column) -> Column:
    """Parse an optional sign and digits as a 64-bit integer, ignoring surrounding whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """Parse an optional sign and digits as a 32-bit integer, ignoring surrounding whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_amount(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double."""
    return text.try_cast("double")


def to_moment(text: Column) -> Column:
    """Parse a feed's UTC timestamp string, truncating to microseconds."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        ntz_to_utc_timestamp(text.try_cast("timestamp_ntz")),
    )


def extract_first_integer(text: Column) -> Column:
    """Extract the first sequence of digits as a 32-bit integer."""
    return empty_to_null(F.regexp_extract(text, "[0-9]+", 0)).try_cast("int")
