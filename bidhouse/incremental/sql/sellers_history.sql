WITH details AS (
    SELECT DISTINCT ON (seller_id, delivered_on) seller_id, name, email, username, delivered_on
    FROM typed_sales
    WHERE seller_id IS NOT NULL AND delivered_on IS NOT NULL
    ORDER BY record_id DESC
),
changes AS (
    SELECT *
    FROM details
    QUALIFY [name, email, username] IS DISTINCT FROM
        (lag([name, email, username]) OVER (PARTITION BY seller_id ORDER BY delivered_on))
)
SELECT
    seller_id, name, email, username,
    delivered_on AS valid_from,
    lead(delivered_on) OVER (PARTITION BY seller_id ORDER BY delivered_on) AS valid_to
FROM changes
