-- Every run of a document's words that is as long as some window is looked up among the windows.
WITH worded AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT
        item_id,
        size,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM worded)
    WHERE doc_id IS NULL AND size > 0
),
runs AS (
    SELECT
        doc_id,
        unnest(range(len(words) - size + 1)) AS place,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])
            AS phrase
    FROM worded
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, place + unnest(range(size)) AS place
        FROM runs
        JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
