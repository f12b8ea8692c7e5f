SELECT DISTINCT ON (sales_id)
    sales_id,
    transactioner AS leader,
    transaction AS leading_amount,
    datetime AS leading_at,
    count(*) OVER (PARTITION BY sales_id) AS offer_count
FROM valid_transactions
WHERE delivered_on IS NOT NULL AND sales_id IS NOT NULL AND isfinite(transaction)
ORDER BY transaction DESC, datetime NULLS LAST, transactioner
