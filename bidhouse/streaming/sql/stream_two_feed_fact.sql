SELECT DISTINCT offer.record_id, seller_id, sales_id, transactioner, transaction, datetime
FROM valid_transactions AS offer
JOIN typed_sales AS sale USING (sales_id)
WHERE abs(offer.delivered_on - sale.delivered_on) <= 28
