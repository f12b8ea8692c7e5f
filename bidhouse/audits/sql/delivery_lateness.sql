SELECT
    delivered_on,
    CASE
        WHEN age > 30 THEN 'older'
        WHEN age >= 8 THEN 'month'
        WHEN age >= 0 THEN 'week'
        WHEN age < 0 THEN 'future'
        ELSE 'undated'
    END AS band,
    count(*) AS row_count,
    max(age)::INTEGER AS max_age_days
FROM (SELECT delivered_on, delivered_on - date_transaction AS age FROM typed_transactions)
WHERE delivered_on IS NOT NULL
GROUP BY ALL
