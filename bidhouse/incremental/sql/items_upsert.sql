SELECT DISTINCT ON (item_id) item_id, item, item_description, datetime AS last_seen_at
FROM valid_transactions
WHERE item_id IS NOT NULL
ORDER BY datetime DESC NULLS LAST, item DESC NULLS LAST, item_description DESC NULLS LAST
