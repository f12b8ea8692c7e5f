SELECT
    sales_id, item_id, transactioner, transaction, datetime,
    if(sales_id IS NULL, 'no_id', 'unknown_sale') AS reason
FROM silver_transactions
ANTI JOIN silver_sales_sellers USING (sales_id)
