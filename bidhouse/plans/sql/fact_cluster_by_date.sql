SELECT
    date_transaction,
    count(*) AS row_count,
    count(DISTINCT sales_id) AS sale_count,
    min(datetime) AS first_at,
    max(datetime) AS last_at
FROM gold_transactions
GROUP BY ALL
