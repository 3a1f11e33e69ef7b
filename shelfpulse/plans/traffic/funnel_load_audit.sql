SELECT loaded_at, count(*) AS written_rows,
       count(*) FILTER (dt IS NOT NULL AND listing_id IS NOT NULL) AS stored_rows,
       count(*) FILTER (dt IS NULL OR listing_id IS NULL) AS rejected_rows,
       min(dt) AS first_dt, max(dt) AS last_dt, 'intact' AS state
FROM funnel_daily
GROUP BY loaded_at
