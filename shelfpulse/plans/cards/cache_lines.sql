-- The lines of the card cache that have a key.
-- uses: sheet_lines
SELECT file_no, line_no, cells[1] AS listing_key, cells[2] AS photos, cells[3] AS created_at,
       NOT regexp_full_match(cells[2], '\d{0,9}') AS damaged
FROM (
    SELECT *, [regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR f IN fields] AS cells
    FROM sheet_lines
    WHERE kind = 'card_cache' AND line_no > 1
)
WHERE cells[1] <> ''
