-- The usernames and emails of all accounts, in the form in which they are matched.
SELECT
    account,
    seller_id,
    nullif(lower(trim(username, ' ')), '') AS username,
    nullif(nullif(nullif(lower(trim(email, ' ')), ''), '@'), 'none@unknown.invalid') AS email
FROM (
    SELECT 'buyer:' || id AS account, NULL AS seller_id, username, email FROM gold_buyers
    UNION ALL
    SELECT 'seller:' || seller_id, seller_id, username, email FROM gold_sellers
)
WHERE account IS NOT NULL
