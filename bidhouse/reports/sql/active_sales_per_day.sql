SELECT
    calendar_date,
    count(sales_id) AS active_sales,
    count(*) FILTER (first_day = calendar_date) AS started_sales,
    count(*) FILTER (last_day = calendar_date) AS ended_sales
FROM dim_calendar
LEFT JOIN (
    SELECT sales_id, min(date_transaction) AS first_day, max(date_transaction) AS last_day
    FROM dated_fact
    GROUP BY ALL
) ON calendar_date BETWEEN first_day AND last_day
GROUP BY calendar_date
