SELECT
    transaction, sales_id, item_id, seller_id, transactioner, open_transaction, price, datetime,
    date_transaction
FROM silver_transactions
JOIN silver_sales_sellers USING (sales_id)
