SELECT DISTINCT * EXCLUDE (record_id, delivered_on)
FROM valid_transactions
WHERE delivered_on IS NOT NULL
