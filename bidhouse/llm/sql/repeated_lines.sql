-- A line goes if it lies in three consecutive lines, not all blank, that occurred before.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
triples AS (
    SELECT
        doc_id,
        place,
        list(line) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
        ) AS triple
    FROM lines
),
covered AS (
    SELECT DISTINCT doc_id, place + unnest(range(3)) AS place, true AS goes
    FROM (
        SELECT *
        FROM triples
        WHERE len(triple) = 3 AND regexp_matches(array_to_string(triple, ''), '[^ \t\r]')
        QUALIFY row_number() OVER (PARTITION BY triple ORDER BY doc_id, place) > 1
    )
),
outcomes AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS remaining,
        count(*) AS n_lines,
        count(goes) AS n_removed
    FROM lines
    LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(remaining, text) AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents
LEFT JOIN outcomes USING (doc_id)
