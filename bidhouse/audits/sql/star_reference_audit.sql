SELECT
    dimension,
    count(*) FILTER (no_key) AS null_rows,
    count(*) FILTER (NOT no_key AND matches = 0) AS unmatched_rows,
    count(*) FILTER (matches = 1) AS single_rows,
    count(*) FILTER (matches > 1) AS multiple_rows
FROM (
    SELECT
        unnest(['gold_items', 'gold_sales', 'gold_sellers', 'gold_buyers', 'dim_calendar'])
            AS dimension,
        unnest([
            item_id IS NULL, sales_id IS NULL, seller_id IS NULL, transactioner IS NULL,
            date_transaction IS NULL
        ]) AS no_key,
        unnest([
            (SELECT count(*) FROM gold_items WHERE item_id = fact.item_id),
            (SELECT count(*) FROM gold_sales WHERE sales_id = fact.sales_id),
            (SELECT count(*) FROM gold_sellers WHERE seller_id = fact.seller_id),
            (SELECT count(*) FROM gold_buyers WHERE username = fact.transactioner),
            (SELECT count(*) FROM dim_calendar WHERE calendar_date = fact.date_transaction)
        ]) AS matches
    FROM gold_transactions AS fact
)
GROUP BY ALL
