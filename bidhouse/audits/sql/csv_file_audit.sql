WITH feeds(feed, header, width) AS (
    VALUES
        ('transactions', 'salesid,transaction,transactioner,opentransaction,itemid,item,'
            || 'item_description,price,datetime', 9),
        ('sales', 'salesid,sales_type,seller_id,name,email,username', 6),
        ('buyers', 'id,name,username,email', 4)
),
lines AS (
    SELECT
        *,
        trim(line_text, ' ') = '' AS blank,
        row_number() OVER (PARTITION BY feed, file_name, blank ORDER BY line_id) AS number,
        len(regexp_extract_all(line_text || ',', '("([^"\\]|\\.|"")*"|[^,]*),')) AS fields
    FROM source_lines
    JOIN feeds USING (feed)
)
SELECT
    feed,
    file_name,
    bool_or(number = 1 AND line_text = header) AS header_ok,
    count(*) FILTER (NOT blank AND number > 1) AS record_count,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND number > 1 AND fields < width) AS short_records,
    count(*) FILTER (NOT blank AND number > 1 AND fields > width) AS long_records
FROM lines
GROUP BY ALL
