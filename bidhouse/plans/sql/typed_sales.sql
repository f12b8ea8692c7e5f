-- Every sale record received, converted, with its texts in `raw`.
SELECT
    record_id,
    delivered_on,
    record AS raw,
    CASE WHEN regexp_full_match(salesid, '\s*[+-]?\d+\s*')
        THEN try_cast(salesid AS BIGINT)
    END AS sales_id,
    sales_type,
    try_cast(regexp_extract(sales_type, '\d+') AS INTEGER) AS sales_days,
    CASE WHEN regexp_full_match(seller_id, '\s*[+-]?\d+\s*')
        THEN try_cast(seller_id AS INTEGER)
    END AS seller_id,
    name,
    email,
    username
FROM sale_records AS record
