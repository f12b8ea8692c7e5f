WITH tallies(build_number, rule_name, checked_rows, failed_rows) AS (
    SELECT 1, 'id_positive', count(*), count(*) FILTER (sales_id <= 0) FROM silver_transactions
    UNION ALL
    SELECT 2, 'id_positive', count(*), count(*) FILTER (sales_id <= 0) FROM valid_transactions
    UNION ALL
    SELECT 2, 'date_plausible', count(*), count(*) - count(*) FILTER (year(date_transaction) >= 2022)
    FROM valid_transactions
    UNION ALL
    SELECT 3, 'has_id', count(*), count(*) - count(seller_id) FROM silver_sellers
    UNION ALL
    SELECT 3, 'email_shape', count(*), count(*) - count(*) FILTER (contains(email, '@'))
    FROM silver_sellers
),
builds AS (
    SELECT
        build_number,
        sum(failed_rows) = 0 AS published,
        -- The second build replaces the table of the first, and has at least its rows.
        max(if(sum(failed_rows) = 0, max(checked_rows), NULL))
            OVER (PARTITION BY build_number = 3 ORDER BY build_number) AS stored_rows
    FROM tallies
    GROUP BY build_number
)
SELECT * FROM tallies JOIN builds USING (build_number)
