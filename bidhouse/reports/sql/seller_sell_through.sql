SELECT
    seller_id,
    count(*) AS listed_sales,
    count(*) FILTER (sales_id IN (SELECT sales_id FROM silver_transactions)) AS sold_sales,
    listed_sales - sold_sales AS unsold_sales,
    sold_sales / listed_sales AS sell_through
FROM silver_sales_sellers
WHERE seller_id IS NOT NULL AND sales_id IS NOT NULL
GROUP BY seller_id
