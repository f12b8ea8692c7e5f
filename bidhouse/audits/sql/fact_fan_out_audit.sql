SELECT
    sales_id,
    seller_count,
    count(*) AS transaction_count,
    count(*) * (seller_count - 1) AS extra_rows,
    coalesce(sum(transaction) FILTER (isfinite(transaction)), 0) * (seller_count - 1)
        AS extra_amount
FROM silver_transactions
JOIN (SELECT sales_id, count(*) AS seller_count FROM silver_sales_sellers GROUP BY ALL)
    USING (sales_id)
WHERE seller_count > 1
GROUP BY sales_id, seller_count
