SELECT
    *,
    sum(amount) OVER (ORDER BY calendar_date ROWS 6 PRECEDING) AS amount_7_days,
    sum(amount) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date)
        AS amount_year_to_date
FROM (
    SELECT
        calendar_date,
        count(sales_id) AS transaction_count,
        count(DISTINCT transactioner) AS buyer_count,
        coalesce(sum(transaction) FILTER (isfinite(transaction)), 0) AS amount
    FROM dim_calendar
    LEFT JOIN gold_transactions ON date_transaction = calendar_date
    GROUP BY ALL
)
