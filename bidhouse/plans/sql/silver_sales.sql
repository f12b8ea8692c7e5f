SELECT *
FROM unchecked_sales
WHERE NOT EXISTS (SELECT 1 FROM unchecked_sales WHERE sales_id IS NULL OR sales_type IS NULL)
