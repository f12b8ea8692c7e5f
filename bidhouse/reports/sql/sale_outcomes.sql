SELECT
    sales_id,
    count(*) AS offer_count,
    count(DISTINCT transactioner) AS bidder_count,
    first(transactioner ORDER BY transaction DESC, datetime NULLS LAST, transactioner) AS winner,
    max(transaction) AS winning_amount,
    min(datetime) AS first_at,
    max(datetime) AS last_at
FROM silver_transactions
WHERE sales_id IS NOT NULL AND isfinite(transaction)
GROUP BY ALL
