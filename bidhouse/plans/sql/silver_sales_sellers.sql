SELECT DISTINCT seller_id, sales_id FROM typed_sales WHERE delivered_on IS NULL
