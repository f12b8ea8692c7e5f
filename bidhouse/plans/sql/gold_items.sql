SELECT DISTINCT item_id, item, item_description FROM silver_transactions
