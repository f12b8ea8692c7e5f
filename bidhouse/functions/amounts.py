"""Arithmetic on amounts, which may be NaN or infinite in silver and gold."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(amount: Column | str) -> Column:
    """Check that `amount` is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return F.abs(amount) < math.inf


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.when(is_finite(column_name), F.col(column_name))


def finite_sum(column_name: str) -> Column:
    """Sum the column's finite values, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(column_name)), F.lit(0.0))
