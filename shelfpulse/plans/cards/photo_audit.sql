-- uses: card_records
WITH runs AS (
    SELECT file_no, unnest(found) AS digits, generate_subscripts(found, 1) AS n
    FROM (SELECT file_no, regexp_extract_all(text, '[0-9]+') AS found FROM dropped_files WHERE kind = 'id_list')
), firsts AS (
    SELECT coalesce(nullif(ltrim(digits, '0'), ''), '0') AS id, file_no, n
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, n) = 1
), cards AS (
    SELECT listing_id::VARCHAR AS id, first(photo_count ORDER BY page_no, pos) AS photo_count
    FROM card_records
    GROUP BY listing_id
)
SELECT f.id AS listing_id, row_number() OVER (ORDER BY file_no, n) AS request_no,
       CASE WHEN c.id IS NULL THEN 'not_found' ELSE 'found' END AS status, photo_count
FROM firsts f LEFT JOIN cards c ON c.id = f.id
