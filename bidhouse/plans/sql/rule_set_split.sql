SELECT
    sales_id, transactioner, transaction, open_transaction, price, datetime,
    concat_ws(
        ',',
        if(amount > 0, NULL, 'amount_positive'),
        if(opening IS NULL OR amount >= opening, NULL, 'opening_met'),
        if(amount <= closing, NULL, 'within_price')
    ) AS broken_rules
FROM (
    SELECT
        *,
        if(isfinite(transaction), transaction, NULL) AS amount,
        if(isfinite(open_transaction), open_transaction, NULL) AS opening,
        if(isfinite(price), price, NULL) AS closing
    FROM silver_transactions
)
WHERE broken_rules <> ''
