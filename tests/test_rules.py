"""Check that rule sets split any input into valid and invalid rows, and raise only on the latter."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidhouse.operators.rules import RuleViolationError, RuleSet
from bidhouse.plans.screening import validate_and_quarantine
from tests.support import assert_rows, make_df

# Each rule pairs a SQL predicate with a Python function that is true for the same rows.
RULES = {
    "a_present": ("a IS NOT NULL", lambda a, b: a is not None),
    "b_positive": ("b > 0", lambda a, b: b is not None and b > 0),
    "either_one": ("a = 1 OR b = 1", lambda a, b: 1 in (a, b)),
    "ordered": ("a <= b", lambda a, b: None not in (a, b) and a <= b),
}
VALUES = st.sampled_from([None, 0, 1, 2])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(VALUES, VALUES)),
    names=st.sets(st.sampled_from(sorted(RULES))),
)
def test_rule_filtering_counts_and_enforcement_are_consistent(spark, rows, names):
    rules = RuleSet({name: RULES[name][0] for name in sorted(names, reverse=True)})
    df = make_df(spark, "a int, b int", rows)
    violations = [
        [name for name in sorted(names) if not RULES[name][1](*row)] for row in rows
    ]

    assert_rows(
        rules.passing(df),
        [row for row, failed_rules in zip(rows, violations) if not failed_rules],
    )
    assert_rows(
        rules.failing(df).withColumn("why", rules.broken_names()),
        [
            (*row, ",".join(failed_rules))
            for row, failed_rules in zip(rows, violations)
            if failed_rules
        ],
    )
    if names:
        counts = [
            (name, len(rows), sum(name in failed_rules for failed_rules in violations))
            for name in names
        ]
        assert_rows(rules.tally(df), counts)
    if any(violations):
        with pytest.raises(RuleViolationError) as exc_info:
            rules.require(df)
        assert any(
            exc_info.value.rule_name in failed_rules for failed_rules in violations
        )
    else:
        assert rules.require(df) is df


def test_validation_writes_silver_and_quarantine_tables(spark, warehouse):
    df = make_df(spark, "size int", [[1], [1], [None], [-1], [50]])
    validate_and_quarantine(
        warehouse,
        "boxes",
        df,
        RuleSet({"small": F.col("size") < 9, "real": "size > 0"}),
    )

    assert_rows(warehouse.table("silver_boxes").read(), [[1], [1]])
    assert_rows(
        warehouse.table("quarantine_boxes").read(),
        [(None, "real,small"), (-1, "real"), (50, "small")],
    )
