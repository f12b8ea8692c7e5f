"""Test exact sample sizes, uniform sampling of duplicates and determinism for a given seed."""

from collections import Counter

import pytest

from bidhouse.audits.queries import quarantine_review_sample
from bidhouse.operators.sampling import sample_per_group
from tests.support import reference_rows, make_df, rows_of


def test_review_sample_takes_up_to_fifty_quarantined_rows_per_failure_reason(
    spark, awkward_data
):
    def get_failure_reason(row):
        return {(True, True): "both", (True, False): "transaction"}.get(
            (row[1] is None, row[2] is None), "transactioner"
        )

    quarantined = [
        (get_failure_reason(row), *row)
        for row in reference_rows(awkward_data, "quarantine_transactions")
    ]
    group_sizes = Counter(row[0] for row in quarantined)
    sample = rows_of(quarantine_review_sample(spark, awkward_data))

    assert min(group_sizes.values()) < 50 < max(group_sizes.values())
    assert sorted(row[:2] for row in sample) == sorted(
        (reason, i + 1)
        for reason, size in group_sizes.items()
        for i in range(min(size, 50))
    )
    assert Counter((row[0], *row[2:]) for row in sample) <= Counter(quarantined)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = make_df(spark, "kind int, value int", [(i % 2, i // 4) for i in range(400)])

    def collect_sample(num_partitions, seed):
        return rows_of(
            sample_per_group(df.repartition(num_partitions), "kind", 5, seed)
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    values = ["often"] * 6 + ["twice"] * 2 + ["once", None]
    df = make_df(
        spark, "kind int, value string", [(k, v) for k in range(2000) for v in values]
    )
    sample_counts = Counter(
        value for _, _, value in rows_of(sample_per_group(df, "kind", 3, seed=0))
    )

    for value, frequency in Counter(values).items():
        assert sample_counts[value] == pytest.approx(
            2000 * 3 * frequency / len(values), rel=0.12
        )
