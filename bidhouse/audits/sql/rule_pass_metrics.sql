SELECT
    'silver_buyers' AS dataset,
    unnest(['valid_id', 'valid_name', 'valid_username', 'valid_email']) AS rule_name,
    'drop' AS action,
    count(*) AS checked_rows,
    count(*) - unnest([
        count(id), count(name), count(username), count(*) FILTER (contains(email, '@'))
    ]) AS failed_rows
FROM bronze_buyers
UNION ALL
SELECT
    'silver_transactions',
    unnest(['valid_transaction', 'valid_transactioner']),
    'drop',
    count(*),
    count(*) - unnest([count(transaction), count(transactioner)])
FROM typed_transactions
WHERE delivered_on IS NULL
UNION ALL
SELECT
    'silver_sales',
    unnest(['valid_salesid', 'valid_sales_type']),
    'fail',
    count(*),
    count(*) - unnest([count(sales_id), count(sales_type)])
FROM unchecked_sales
