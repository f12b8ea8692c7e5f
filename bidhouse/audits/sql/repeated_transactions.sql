SELECT *, count(*) AS copies FROM silver_transactions GROUP BY ALL HAVING copies > 1
