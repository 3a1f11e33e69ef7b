-- uses: outlier_report, card_cache_load
WITH cached AS (
    SELECT listing_key, photo_count,
           regexp_full_match(created_at, '\d{4}(-\d\d?){2}T([01]?\d|2[0-3])(:[0-5]?\d){2}(\.\d{1,6})?Z?') AS shaped,
           coalesce(CASE WHEN shaped AND created_at NOT LIKE '0000%'
                         THEN strftime(try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d'), '%d.%m.%Y') END,
                    created_at) AS shown_date
    FROM card_cache_load
), cache_state(usable) AS (
    SELECT EXISTS (FROM dropped_files WHERE kind = 'card_cache') AND NOT EXISTS (FROM cache_lines WHERE damaged)
)
SELECT r.* REPLACE (
    CASE WHEN (FROM cache_state) THEN greatest(coalesce(photo_count, 0) - 2, 0) ELSE extra_photos END AS extra_photos,
    CASE WHEN (FROM cache_state) THEN coalesce(shown_date, '') ELSE card_created END AS card_created
)
FROM outlier_report r LEFT JOIN cached ON listing_key = listing_id::VARCHAR
ORDER BY impressions DESC, item_id
