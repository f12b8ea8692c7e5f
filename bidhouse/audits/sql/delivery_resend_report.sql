WITH received (feed, delivered_on, texts) AS (
    SELECT 'transactions', delivered_on, [*COLUMNS(* EXCLUDE (record_id, delivered_on))]
    FROM transaction_records
    UNION ALL
    SELECT 'sales', delivered_on, [*COLUMNS(* EXCLUDE (record_id, delivered_on))]
    FROM sale_records
    UNION ALL
    SELECT 'buyers', delivered_on, [*COLUMNS(* EXCLUDE (record_id, delivered_on))]
    FROM buyer_records
),
traced AS (
    SELECT *, row_number() OVER copies AS turn, first_value(delivered_on) OVER copies AS first_on
    FROM received
    WINDOW copies AS (PARTITION BY feed, texts ORDER BY delivered_on NULLS FIRST)
)
SELECT
    feed,
    delivered_on,
    count(*) FILTER (turn = 1) AS new_rows,
    count(*) FILTER (first_on IS NULL) AS from_export,
    count(*) FILTER (first_on < delivered_on) AS from_earlier_delivery,
    count(*) FILTER (first_on = delivered_on AND turn > 1) AS from_same_delivery
FROM traced
WHERE delivered_on IS NOT NULL
GROUP BY ALL
