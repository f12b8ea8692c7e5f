"""Rolling sums over date ranges that avoid a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_trailing_sums(
    df: DataFrame, date_col: str, max_lag: int, min_lag: int, **sums: str
) -> DataFrame:
    """For each `name=source`, add the sum of `source` from `max_lag` to `min_lag` days back.

    `df` must have one row per date. Both bounds are inclusive and count calendar days, so missing
    dates do not extend the window. The sum is null for an empty window or a null date.
    """
    # Partition the window by year, replicating each row into any later year that looks back to it.
    years = F.sequence(F.year(date_col), F.year(F.date_add(date_col, max_lag)))
    year_window = Window.partitionBy("_year").orderBy(F.unix_date(date_col))
    frame = year_window.rangeBetween(-max_lag, -min_lag)
    with_sums = df.withColumn("_year", F.explode_outer(years)).withColumns(
        {
            name: F.when(F.col(date_col).isNotNull(), F.sum(source).over(frame))
            for name, source in sums.items()
        }
    )
    return with_sums.filter(F.col("_year").eqNullSafe(F.year(date_col))).drop("_year")
