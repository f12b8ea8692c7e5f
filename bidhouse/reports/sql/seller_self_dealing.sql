SELECT
    seller_id,
    bidder AS transactioner,
    matched_by,
    count(*) AS offer_count,
    count(DISTINCT sales_id) AS sale_count
FROM (
    SELECT
        *,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM account_identifiers
                WHERE seller_id = fact.seller_id AND username = fact.bidder
            ) THEN 'username'
            WHEN EXISTS (
                SELECT 1
                FROM account_identifiers AS seller
                JOIN account_identifiers AS buyer USING (email)
                WHERE seller.seller_id = fact.seller_id
                    AND buyer.seller_id IS NULL
                    AND buyer.username = fact.bidder
            ) THEN 'email'
        END AS matched_by
    FROM (SELECT *, lower(trim(transactioner, ' ')) AS bidder FROM gold_transactions) AS fact
)
WHERE matched_by IS NOT NULL
GROUP BY seller_id, bidder, matched_by
