SELECT
    date_transaction,
    count(*) AS transaction_count,
    coalesce(sum(transaction) FILTER (isfinite(transaction)), 0) AS amount,
    count(DISTINCT delivered_on) AS revision_count,
    max(delivered_on) AS last_revised_on
FROM valid_transactions
WHERE date_transaction IS NOT NULL
GROUP BY ALL
