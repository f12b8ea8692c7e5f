WITH cells AS (
    SELECT
        'transactions' AS feed,
        unnest(['salesid', 'transaction', 'opentransaction', 'itemid', 'price', 'datetime'])
            AS column_name,
        unnest([
            raw.salesid, raw.transaction, raw.opentransaction, raw.itemid, raw.price, raw.datetime
        ]) AS cell,
        unnest([
            sales_id IS NULL, transaction IS NULL, open_transaction IS NULL, item_id IS NULL,
            price IS NULL, datetime IS NULL
        ]) AS gives_null
    FROM typed_transactions
    WHERE delivered_on IS NULL
    UNION ALL
    SELECT
        'sales',
        unnest(['salesid', 'seller_id']),
        unnest([raw.salesid, raw.seller_id]),
        unnest([sales_id IS NULL, seller_id IS NULL])
    FROM typed_sales
    WHERE delivered_on IS NULL
)
SELECT
    feed,
    column_name,
    count(*) - count(cell) AS missing_rows,
    count(*) FILTER (NOT gives_null) AS converted_rows,
    count(cell) FILTER (gives_null) AS failed_rows,
    first(cell ORDER BY times DESC, cell) FILTER (gives_null AND cell IS NOT NULL)
        AS commonest_failure
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, cell) AS times FROM cells)
GROUP BY ALL
