SELECT nullif(COLUMNS(*), '') FROM raw_buyers
