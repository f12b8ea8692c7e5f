SELECT
    calendar_year, quarter_of_year,
    row_number() OVER (
        PARTITION BY calendar_year, quarter_of_year ORDER BY buyer_count DESC, item_id
    )::INTEGER AS place,
    item_id,
    (SELECT min(item) FROM gold_items WHERE item_id = demand.item_id) AS item,
    buyer_count, sale_count
FROM (
    SELECT
        calendar_year, quarter_of_year, item_id,
        count(DISTINCT transactioner) AS buyer_count,
        count(DISTINCT sales_id) AS sale_count
    FROM dated_fact
    WHERE item_id IS NOT NULL
    GROUP BY ALL
) AS demand
QUALIFY place <= 10
