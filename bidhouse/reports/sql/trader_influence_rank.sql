WITH RECURSIVE shares AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM trader_demand
),
traders AS (
    SELECT trader, count(*) OVER () AS n, trader NOT IN (SELECT source FROM shares) AS dead_end
    FROM (SELECT source AS trader FROM shares UNION SELECT target FROM shares)
),
scores(iteration, trader, score) AS (
    SELECT 0, trader, 1 / n FROM traders
    UNION ALL
    SELECT
        iteration + 1,
        trader,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    JOIN traders USING (trader)
    LEFT JOIN (
        SELECT target AS trader, sum(score * share) AS inflow
        FROM scores JOIN shares ON source = scores.trader
        GROUP BY target
    ) USING (trader)
    WHERE iteration < 20
)
SELECT trader, score FROM scores WHERE iteration = 20
