-- uses: last_cards
WITH numbers AS (
    SELECT TRY_CAST(piece AS DOUBLE) AS number
    FROM (SELECT unnest(string_split_regex(text, '[ \t-\r,;]')) AS piece FROM dropped_files WHERE kind = 'id_list')
    WHERE regexp_full_match(piece, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT listing_id, coalesce(c.photo_count, 0) AS photo_count
FROM (SELECT DISTINCT trunc(number)::BIGINT AS listing_id FROM numbers WHERE abs(number) < 1e15)
LEFT JOIN last_cards c USING (listing_id)
