-- The rows that the sales rules are applied to.
SELECT DISTINCT ON (raw.salesid, sales_type) sales_id, sales_type, sales_days
FROM typed_sales
WHERE delivered_on IS NULL
