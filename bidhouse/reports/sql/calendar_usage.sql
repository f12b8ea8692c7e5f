SELECT days.*, count(sales_id) AS transaction_count
FROM dim_calendar AS days
LEFT JOIN gold_transactions ON date_transaction = calendar_date
GROUP BY ALL
