"""Check that the fact table's referential integrity audit balances tasks regardless of key skew."""

from pyspark.sql import functions as F

from bidhouse.audits.star import check_referential_integrity
from bidhouse.plans import gold, silver
from bidhouse.sources.feeds import TRANSACTIONS
from tests.support import assert_rows, final_plan, make_df, make_raw_df, rows_of


def test_balanced_fact_preserves_rows_and_limits_partition_size(spark, monkeypatch):
    monkeypatch.setattr("bidhouse.operators.hot_keys.ROWS_PER_TASK", 100)
    sales_ids = [*map(str, range(3000)), *["1", None] * 500]
    offers_df = silver.transactions(
        make_raw_df(
            spark, TRANSACTIONS, *({"salesid": sales_id} for sales_id in sales_ids)
        )
    )
    bridge_rows = [
        (8, 1),
        (8, 2),
        (8, None),
        *((7, sales_id) for sales_id in range(2900)),
    ]
    bridge_df = make_df(spark, "seller_id int, sales_id bigint", bridge_rows)
    fact_df = gold.build_balanced_fact(offers_df, bridge_df)

    assert_rows(fact_df, rows_of(gold.fact(offers_df, bridge_df)))
    partitions_pdf = fact_df.select(
        "sales_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf.query("sales_id != 1")["task"].value_counts().max() < 200


def test_integrity_check_does_not_compute_dimensions_during_key_matching(spark):
    fact_df = make_df(spark, "sales_id bigint", zip([None, 1, 1, 2, 3]))
    sales_df = make_df(
        spark, "sales_id bigint, sales_type string", [(1, "a"), (1, "b"), (2, "a")] * 2
    )
    report_df = check_referential_integrity(
        fact_df, {"gold_sales": sales_df.distinct()}
    )

    assert "sales_type" not in final_plan(report_df)
    assert_rows(report_df, [("gold_sales", 1, 1, 1, 2)])
