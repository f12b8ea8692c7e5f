SELECT feed, rule_name, count(*) FILTER (broken) AS broken_rows, count(*) AS quarantined_rows
FROM (
    SELECT
        'buyers' AS feed,
        unnest(['valid_id', 'valid_name', 'valid_username', 'valid_email']) AS rule_name,
        unnest([id IS NULL, name IS NULL, username IS NULL, contains(email, '@') IS NOT TRUE])
            AS broken
    FROM quarantine_buyers
    UNION ALL
    SELECT
        'transactions',
        unnest(['valid_transaction', 'valid_transactioner']),
        unnest([transaction IS NULL, transactioner IS NULL])
    FROM quarantine_transactions
)
GROUP BY ALL
HAVING broken_rows > 0
