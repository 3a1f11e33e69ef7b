-- uses: cache_lines
SELECT listing_key, coalesce(TRY_CAST(photos AS INT), 0) AS photo_count, created_at
FROM cache_lines
WHERE NOT EXISTS (FROM cache_lines WHERE damaged)
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY file_no DESC, line_no DESC) = 1
