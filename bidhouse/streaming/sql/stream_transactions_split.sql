SELECT record_id, 'silver' AS destination, transactioner, sales_id, transaction, datetime
FROM valid_transactions
WHERE delivered_on IS NOT NULL
UNION ALL
SELECT record_id, 'quarantine', transactioner, NULL, NULL, NULL
FROM transaction_records
WHERE delivered_on IS NOT NULL AND (transaction IS NULL OR transactioner IS NULL)
