SELECT * FROM bronze_transactions WHERE transaction IS NULL OR transactioner IS NULL
