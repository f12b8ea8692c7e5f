SELECT
    transaction, sales_id, item_id, seller_id, transactioner, open_transaction, price, datetime,
    date_transaction,
    greatest(delivered_on, paired_on) AS loaded_on
FROM valid_transactions
JOIN (
    SELECT DISTINCT ON (sales_id, seller_id) sales_id, seller_id, delivered_on AS paired_on
    FROM typed_sales
    ORDER BY delivered_on NULLS FIRST
) USING (sales_id)
