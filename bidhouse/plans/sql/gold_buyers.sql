SELECT * FROM silver_buyers
