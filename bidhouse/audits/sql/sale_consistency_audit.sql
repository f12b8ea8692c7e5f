SELECT
    sales_id,
    count(*) AS transaction_count,
    count(DISTINCT item_id) AS item_count,
    count(DISTINCT open_transaction) FILTER (isfinite(open_transaction)) AS opening_count,
    count(DISTINCT price) FILTER (isfinite(price)) AS price_count
FROM silver_transactions
WHERE sales_id IS NOT NULL
GROUP BY ALL
HAVING item_count > 1 OR opening_count > 1 OR price_count > 1
