"""Identity expressions that only affect Spark's query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column to block predicate pushdown through the projection that selects it.

    Catalyst pushes a filter below a projection by inlining the projected expressions, and infers
    such a filter for every join key, so a string can end up being parsed five times. It does not
    push filters past a nondeterministic column. Unused columns are still pruned.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def hide_partitioning(key: str) -> Column:
    """Return the key's value in an expression that hides its partitioning from the planner."""
    return F.greatest(key, key)
