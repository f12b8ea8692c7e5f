SELECT * FROM bronze_buyers
EXCEPT ALL
SELECT * FROM silver_buyers
