SELECT
    sales_id, item_id, seller_id, transactioner, transaction, datetime,
    (SELECT min(item) FROM gold_items WHERE item_id = fact.item_id) AS item,
    (SELECT min(sales_type) FROM gold_sales WHERE sales_id = fact.sales_id) AS sales_type,
    (SELECT min(name) FROM gold_sellers WHERE seller_id = fact.seller_id) AS seller_name,
    (SELECT min(name) FROM gold_buyers WHERE username = fact.transactioner) AS buyer_name,
    date_int,
    is_week_day
FROM gold_transactions AS fact
LEFT JOIN dim_calendar ON calendar_date = date_transaction
