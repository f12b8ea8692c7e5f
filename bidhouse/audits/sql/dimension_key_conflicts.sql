SELECT *
FROM (
    SELECT
        'gold_items' AS dimension,
        item_id::VARCHAR AS key_value,
        count(*) AS row_count,
        count(DISTINCT version) AS version_count
    FROM gold_items AS version GROUP BY ALL
    UNION ALL
    SELECT 'gold_sales', sales_id::VARCHAR, count(*), count(DISTINCT version)
    FROM gold_sales AS version GROUP BY ALL
    UNION ALL
    SELECT 'gold_sellers', seller_id::VARCHAR, count(*), count(DISTINCT version)
    FROM gold_sellers AS version GROUP BY ALL
    UNION ALL
    SELECT 'gold_buyers', id, count(*), count(DISTINCT version)
    FROM gold_buyers AS version GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
