WITH cohorts AS (
    SELECT
        transactioner,
        date_trunc('month', min(date_transaction))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated_fact
    GROUP BY transactioner
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_transaction)::INTEGER AS months_later,
    count(DISTINCT transactioner) AS active_buyers,
    cohort_size,
    active_buyers / cohort_size AS retention
FROM dated_fact
JOIN cohorts USING (transactioner)
GROUP BY cohort_month, months_later, cohort_size
