-- Every transaction received, converted, with its texts in `raw`.
SELECT
    raw.record_id,
    raw.delivered_on,
    raw,
    CASE WHEN regexp_full_match(raw.salesid, '\s*[+-]?\d+\s*')
        THEN try_cast(raw.salesid AS BIGINT)
    END AS sales_id,
    try_cast(raw.transaction AS DOUBLE) AS transaction,
    raw.transactioner,
    try_cast(raw.opentransaction AS DOUBLE) AS open_transaction,
    CASE WHEN regexp_full_match(raw.itemid, '\s*[+-]?\d+\s*')
        THEN try_cast(raw.itemid AS BIGINT)
    END AS item_id,
    raw.item,
    trim(raw.item_description, ' ') AS item_description,
    try_cast(raw.price AS DOUBLE) AS price,
    moment AS datetime,
    moment::DATE AS date_transaction
FROM (
    SELECT
        record AS raw,
        CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,9}')
            THEN try_strptime(left(datetime, 26), '%Y-%m-%d %H:%M:%S.%f')
        END AS moment
    FROM transaction_records AS record
)
