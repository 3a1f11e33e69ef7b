-- uses: card_change_history
WITH changes AS (
    SELECT listing_id, version_no, TRY_CAST(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d') AS DATE) AS change_date,
           lag(photo_count) OVER w AS photos_before, photo_count AS photos_after
    FROM card_change_history
    WINDOW w AS (PARTITION BY listing_id ORDER BY version_no)
    QUALIFY updated_at <> lag(updated_at) OVER w AND change_date >= DATE '0001-01-01'
)
SELECT c.*,
       coalesce(sum(impressions) FILTER (dt < change_date), 0)::BIGINT AS impressions_before,
       coalesce(sum(impressions) FILTER (dt > change_date), 0)::BIGINT AS impressions_after,
       coalesce(sum(clicks) FILTER (dt < change_date), 0) / nullif(impressions_before, 0) AS ctr_before,
       coalesce(sum(clicks) FILTER (dt > change_date), 0) / nullif(impressions_after, 0) AS ctr_after
FROM changes c
LEFT JOIN funnel_daily f ON f.listing_id = c.listing_id AND dt BETWEEN change_date - 7 AND change_date + 7
GROUP BY c.listing_id, version_no, change_date, photos_before, photos_after
