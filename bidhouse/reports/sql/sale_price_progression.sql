SELECT
    sales_id, datetime, transactioner, transaction,
    max(transaction) OVER earlier AS best_before,
    count(*) OVER earlier AS earlier_offers,
    best_before IS NULL OR transaction > best_before AS takes_lead
FROM silver_transactions
WHERE sales_id IS NOT NULL AND datetime IS NOT NULL AND isfinite(transaction)
WINDOW earlier AS (
    PARTITION BY sales_id ORDER BY epoch_us(datetime)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
