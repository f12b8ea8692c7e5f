SELECT *
FROM bronze_transactions
WHERE transactioner IS NOT NULL
    AND transaction IS NOT NULL
    AND try_cast(transaction AS DOUBLE) IS NULL
