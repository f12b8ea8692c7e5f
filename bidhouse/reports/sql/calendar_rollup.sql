SELECT
    CASE grouping(calendar_year, quarter_of_year, month_of_year)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
    END AS period_level,
    calendar_year, quarter_of_year, month_of_year,
    count(*) AS transaction_count,
    count(DISTINCT sales_id) AS sale_count,
    count(DISTINCT transactioner) AS buyer_count,
    coalesce(sum(transaction) FILTER (isfinite(transaction)), 0) AS amount
FROM dated_fact
GROUP BY ROLLUP (calendar_year, quarter_of_year, month_of_year)
HAVING count(*) > 0
