SELECT nullif(COLUMNS(*), '') FROM raw_transactions
