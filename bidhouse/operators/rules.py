"""Named data quality rules, used to drop, quarantine, fail on or count invalid rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleViolationError(Exception):
    """Raised when a row violates a mandatory data quality rule."""

    def __init__(self, rule_name: str) -> None:
        super().__init__(f"a row breaks the rule {rule_name}")
        self.rule_name = rule_name


@dataclass(frozen=True)
class RuleSet:
    """A set of named rules, each a SQL predicate or a Column.

    A rule passes only when it evaluates to true; null counts as a violation. Every input row
    therefore appears in exactly one of `passing` and `failing`.
    """

    rules: Mapping[str, str | Column]

    def holds(self, name: str) -> Column:
        rule = self.rules[name]
        return F.expr(rule) if isinstance(rule, str) else rule

    def is_broken(self, name: str) -> Column:
        return ~self.holds(name).eqNullSafe(True)

    def all_hold(self) -> Column:
        return reduce(operator.and_, map(self.holds, self.rules), F.lit(True))

    def any_broken(self) -> Column:
        return reduce(operator.or_, map(self.is_broken, self.rules), F.lit(False))

    def broken_names(self) -> Column:
        """Return the names of the rules a row violates as a sorted, comma-separated string."""
        names = [
            F.when(self.is_broken(name), F.lit(name)) for name in sorted(self.rules)
        ]
        return F.concat_ws(",", *names)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        return df.filter(self.all_hold())

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate at least one rule, once each."""
        return df.filter(self.any_broken())

    def require(self, df: DataFrame) -> DataFrame:
        """Return `df` if all rows pass; otherwise raise `RuleViolationError`.

        Validation runs eagerly, before anything is written, and stops at the first invalid row.
        """
        violation_flags = [self.is_broken(name) for name in self.rules]
        first_failure = self.failing(df).select(*violation_flags).first()
        if first_failure:
            raise RuleViolationError(
                next(
                    name
                    for name, violated in zip(self.rules, first_failure)
                    if violated
                )
            )
        return df

    def tally(self, df: DataFrame) -> DataFrame:
        """Return `rule_name`, `checked_rows` and `failed_rows` for each rule, in a single pass."""
        counts = [
            F.struct(
                F.lit(name).alias("rule_name"),
                F.count("*").alias("checked_rows"),
                F.count_if(self.is_broken(name)).alias("failed_rows"),
            )
            for name in self.rules
        ]
        return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
