SELECT * EXCLUDE (raw)
FROM typed_transactions
WHERE transaction IS NOT NULL AND transactioner IS NOT NULL
