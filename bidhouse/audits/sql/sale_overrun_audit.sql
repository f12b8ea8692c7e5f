SELECT *, (last_date - first_date - sales_days)::INTEGER AS overrun_days
FROM (
    SELECT
        sales_id,
        max(sales_days) AS sales_days,
        min(date_transaction) AS first_date,
        max(date_transaction) AS last_date
    FROM silver_transactions
    JOIN gold_sales USING (sales_id)
    GROUP BY ALL
)
WHERE overrun_days > 0
