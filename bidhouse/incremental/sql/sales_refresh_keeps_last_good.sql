SELECT DISTINCT ON (raw.salesid, sales_type) sales_id, sales_type, sales_days
FROM typed_sales
QUALIFY bool_and(sales_id IS NOT NULL AND sales_type IS NOT NULL) OVER (PARTITION BY delivered_on)
