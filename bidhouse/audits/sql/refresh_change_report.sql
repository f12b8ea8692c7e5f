WITH versions AS (
    SELECT
        'gold_items' AS dimension,
        item_id::VARCHAR AS key_value,
        [item, item_description] AS version,
        delivered_on
    FROM valid_transactions
    UNION ALL
    SELECT 'gold_sellers', seller_id::VARCHAR, [name, email, username], delivered_on
    FROM typed_sales
    UNION ALL
    SELECT 'gold_buyers', id, [name, username, email], delivered_on FROM valid_buyers
)
SELECT
    dimension,
    key_value,
    if(bool_or(delivered_on IS NULL), 'changed', 'new') AS change_kind,
    count(DISTINCT version) FILTER (delivered_on IS NULL) AS versions_before,
    count(DISTINCT version) AS versions_after
FROM versions
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING versions_after > versions_before
