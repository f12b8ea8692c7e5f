WITH unmatched AS (
    SELECT transactioner, nullif(lower(trim(transactioner, ' ')), '') AS plain, count(*) AS offers
    FROM silver_transactions
    WHERE transactioner NOT IN (SELECT username FROM gold_buyers)
    GROUP BY ALL
)
SELECT
    transactioner,
    offers AS offer_count,
    CASE
        WHEN count(username) > 0 THEN 'spelling'
        WHEN plain IN (SELECT lower(trim(username, ' ')) FROM quarantine_buyers) THEN 'quarantined'
        ELSE 'unregistered'
    END AS reason,
    min(username) AS suggested_username
FROM unmatched
LEFT JOIN gold_buyers ON plain = lower(trim(username, ' '))
GROUP BY transactioner, plain, offers
