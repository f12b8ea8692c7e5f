"""A skew-tolerant equi-join that distributes hot keys across tasks."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.hints import hide_partitioning
from bidhouse.session import is_skew_join_enabled


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, with `lookup` on the shared `keys` columns.

    Spark broadcasts `lookup` if it is under the broadcast threshold. Otherwise it shuffles both
    sides and splits skewed partitions, but only if the join runs in its own stage. It silently
    skips this optimization when the lookup was just grouped by the join key, or when the next step
    groups or joins by it. The keys' partitioning is therefore hidden from the optimizer.

    `how` is "inner", "left", "left_semi" or "left_anti". `condition` is an extra join predicate.
    """
    if not is_skew_join_enabled(rows.sparkSession):
        warnings.warn(
            "this session cannot split a hot key; see bidhouse.session.SETTINGS"
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumns(
        {alias: hide_partitioning(key) for key, alias in key_aliases.items()}
    )
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined = rows.join(lookup.drop(*keys), join_conditions, how).drop(
        *key_aliases.values()
    )
    return joined.withColumns({key: hide_partitioning(key) for key in keys})


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()
