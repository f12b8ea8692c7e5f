SELECT
    record_id, pairs.seller_id, sales_id, date_transaction, valid_from,
    name AS seller_name,
    email AS seller_email
FROM valid_transactions
JOIN (SELECT DISTINCT sales_id, seller_id FROM typed_sales) AS pairs USING (sales_id)
LEFT JOIN sellers_history AS history
    ON history.seller_id = pairs.seller_id
    AND valid_from <= date_transaction
    AND date_transaction < coalesce(valid_to, DATE 'infinity')
WHERE delivered_on IS NOT NULL AND pairs.seller_id IS NOT NULL
