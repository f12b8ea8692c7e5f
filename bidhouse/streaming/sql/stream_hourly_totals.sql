SELECT
    date_trunc('hour', datetime) AS hour_start,
    count(*) AS transaction_count,
    coalesce(sum(transaction) FILTER (isfinite(transaction)), 0) AS amount,
    max(transaction) FILTER (isfinite(transaction)) AS max_amount
FROM silver_transactions
WHERE datetime IS NOT NULL
GROUP BY ALL
