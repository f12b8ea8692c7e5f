WITH cells AS (
    SELECT 'transactions' AS feed, *
    FROM bronze_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales', * FROM bronze_sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buyers', *
    FROM bronze_buyers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    feed,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) FILTER (cell <> trim(cell, ' ')) AS padded_count,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
