SELECT
    username,
    count(transactioner) AS offer_count,
    count(DISTINCT sales_id) AS sales_entered,
    (SELECT count(*) FROM sale_outcomes WHERE winner = username) AS sales_won,
    (SELECT coalesce(sum(winning_amount), 0) FROM sale_outcomes WHERE winner = username)
        AS amount_won,
    min(date_transaction) AS first_date,
    max(date_transaction) AS last_date
FROM (SELECT DISTINCT username FROM gold_buyers)
LEFT JOIN silver_transactions ON transactioner = username
GROUP BY username
