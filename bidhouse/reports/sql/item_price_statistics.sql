SELECT
    item_id,
    count(*) AS sale_count,
    min(price) AS min_price,
    quantile_cont(price, 0.25) AS lower_quartile,
    quantile_cont(price, 0.5) AS median_price,
    quantile_cont(price, 0.75) AS upper_quartile,
    max(price) AS max_price,
    avg(price) AS mean_price
FROM (
    SELECT item_id, sales_id, max(price) AS price
    FROM silver_transactions
    WHERE item_id IS NOT NULL AND sales_id IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
GROUP BY ALL
