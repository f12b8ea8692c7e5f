SELECT
    delivered_on,
    count(*) AS row_count,
    count(*) - count(sales_id) AS bad_salesid_rows,
    count(*) - count(sales_type) AS bad_sales_type_rows,
    bool_and(sales_id IS NOT NULL AND sales_type IS NOT NULL) AS accepted
FROM typed_sales
WHERE delivered_on IS NOT NULL
GROUP BY ALL
