SELECT nullif(COLUMNS(*), '') FROM raw_sales
