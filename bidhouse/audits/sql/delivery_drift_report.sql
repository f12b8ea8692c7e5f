WITH cells AS (
    SELECT 'transactions' AS feed, * FROM transaction_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, delivered_on))))
    UNION ALL
    SELECT 'sales', * FROM sale_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, delivered_on))))
    UNION ALL
    SELECT 'buyers', * FROM buyer_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, delivered_on))))
),
shares AS (
    SELECT feed, column_name, count(*) FILTER (cell IS NULL) / count(*) AS share
    FROM cells
    WHERE delivered_on IS NULL
    GROUP BY ALL
)
SELECT
    feed,
    delivered_on,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS missing_rows,
    row_count * share AS expected_rows,
    (missing_rows - expected_rows) / sqrt(expected_rows * (1 - share) + 1) AS deviation,
    coalesce(deviation > 4, false) AS alert
FROM cells
LEFT JOIN shares USING (feed, column_name)
WHERE delivered_on IS NOT NULL
GROUP BY feed, delivered_on, column_name, share
