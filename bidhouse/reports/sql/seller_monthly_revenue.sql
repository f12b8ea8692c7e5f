WITH months AS (
    SELECT
        seller_id,
        date_trunc('month', last_at)::DATE AS month_start,
        count(*) AS sale_count,
        sum(winning_amount) AS revenue
    FROM sale_outcomes
    JOIN silver_sales_sellers USING (sales_id)
    WHERE seller_id IS NOT NULL AND last_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, previous.revenue AS previous_revenue
FROM months AS this
LEFT JOIN months AS previous
    ON previous.seller_id = this.seller_id
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
