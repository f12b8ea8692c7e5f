-- The graph in which traders are ranked: how many offers each made to each seller.
WITH offers AS MATERIALIZED (
    SELECT nullif(lower(trim(transactioner, ' ')), '') AS source, target
    FROM gold_transactions
    JOIN (SELECT seller_id, min(username) AS target FROM account_identifiers GROUP BY ALL)
        USING (seller_id)
)
SELECT source, target, count(*) FILTER (source <> target) AS weight
FROM offers
GROUP BY ALL
HAVING weight > 0
