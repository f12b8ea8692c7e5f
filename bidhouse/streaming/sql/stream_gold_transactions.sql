SELECT * FROM gold_transactions
