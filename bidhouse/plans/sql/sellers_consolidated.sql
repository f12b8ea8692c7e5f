WITH counted AS (
    SELECT
        *,
        count(name) OVER (PARTITION BY seller_id, name) AS name_votes,
        count(email) OVER (PARTITION BY seller_id, email) AS email_votes,
        count(username) OVER (PARTITION BY seller_id, username) AS username_votes
    FROM typed_sales
    WHERE delivered_on IS NULL AND seller_id IS NOT NULL
)
SELECT
    seller_id,
    first(name ORDER BY name_votes DESC, name) AS name,
    first(email ORDER BY email_votes DESC, email) AS email,
    first(username ORDER BY username_votes DESC, username) AS username
FROM counted
GROUP BY seller_id
