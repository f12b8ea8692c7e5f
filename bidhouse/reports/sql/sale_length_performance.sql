SELECT
    sales_days,
    count(*) AS sale_count,
    count(offer_count) AS sold_count,
    avg(coalesce(offer_count, 0)) AS mean_offers,
    median(winning_amount) AS median_winning_amount
FROM (SELECT DISTINCT sales_id, sales_days FROM gold_sales)
LEFT JOIN sale_outcomes USING (sales_id)
GROUP BY ALL
