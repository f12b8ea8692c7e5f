SELECT DISTINCT seller_id, name, email, username FROM typed_sales WHERE delivered_on IS NULL
