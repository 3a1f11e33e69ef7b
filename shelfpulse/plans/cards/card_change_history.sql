-- uses: card_records
WITH seen AS (
    SELECT *,
           photo_count IS DISTINCT FROM lag(photo_count) OVER (PARTITION BY listing_id ORDER BY page_no, pos) AS starts
    FROM card_records JOIN (SELECT page_no, fetched_at FROM card_pages) USING (page_no)
    WHERE listing_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listing_id ORDER BY page_no, pos)::INT AS version_no FROM seen
), versions AS (
    SELECT listing_id, version_no, photo_count, count(*) AS seen_count, max(updated_at) FILTER (starts) AS updated_at,
           max(fetched_at) FILTER (starts) AS valid_from
    FROM numbered
    GROUP BY listing_id, version_no, photo_count
)
SELECT *, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version_no) AS valid_to FROM versions
