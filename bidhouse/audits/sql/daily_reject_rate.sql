WITH days AS (
    SELECT
        date_transaction,
        count(*) AS row_count,
        count(*) FILTER (transaction IS NULL OR transactioner IS NULL) AS rejected_rows
    FROM typed_transactions
    WHERE delivered_on IS NULL
    GROUP BY ALL
)
SELECT
    today.*,
    today.rejected_rows / today.row_count AS reject_rate,
    sum(past.rejected_rows) / sum(past.row_count) AS baseline_rate,
    (today.rejected_rows * sum(past.row_count) > 2 * sum(past.rejected_rows) * today.row_count)
        IS TRUE AS alert
FROM days AS today
LEFT JOIN days AS past ON today.date_transaction - past.date_transaction BETWEEN 1 AND 28
GROUP BY today.date_transaction, today.row_count, today.rejected_rows
