-- Every two documents that share a shingle are compared, and the links are followed to their ends.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[i + 1:i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members AS a
    JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT
    doc_id,
    any_value(len(shingles)) AS n_shingles,
    min(other) AS component_id,
    min(other) = doc_id AS kept
FROM sets
JOIN reached USING (doc_id)
GROUP BY doc_id
