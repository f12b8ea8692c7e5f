WITH marked AS (
    SELECT
        *,
        datetime > lag(datetime) OVER (PARTITION BY transactioner ORDER BY datetime)
            + INTERVAL 30 MINUTE AS after_pause
    FROM silver_transactions
    WHERE datetime IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY transactioner ORDER BY datetime) AS number
    FROM marked
)
SELECT
    transactioner,
    min(datetime) AS started_at,
    max(datetime) AS ended_at,
    count(*) AS offer_count,
    count(DISTINCT sales_id) AS sale_count
FROM numbered
GROUP BY transactioner, number
