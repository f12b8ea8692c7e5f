SELECT
    raw.transaction AS sent_amount,
    * EXCLUDE (record_id, delivered_on, raw)
    REPLACE (try_cast(translate(raw.transaction, ',$', '.') AS DOUBLE) AS transaction)
FROM typed_transactions
WHERE delivered_on IS NULL
    AND transactioner IS NOT NULL
    AND typed_transactions.transaction IS NULL
    AND regexp_full_match(raw.transaction, ' *\$? *-?\d+(\.\d+|,\d{1,2})? *')
