SELECT
    held.*,
    CASE
        WHEN held.id IS NULL THEN 'no_id'
        WHEN released_on IS NOT NULL THEN 'released'
        ELSE 'waiting'
    END AS status,
    released_on
FROM quarantine_buyers AS held
LEFT JOIN (SELECT id, min(delivered_on) AS released_on FROM valid_buyers GROUP BY id) USING (id)
