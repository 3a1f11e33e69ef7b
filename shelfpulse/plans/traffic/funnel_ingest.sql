WITH judged AS (SELECT *, dt IS NOT NULL AND listing_id IS NOT NULL AS kept FROM funnel_daily)
SELECT dt, count(*) FILTER (kept) AS stored_rows, count(*) FILTER (NOT kept) AS rejected_rows,
       coalesce(sum(COLUMNS(['impressions', 'clicks', 'orders'])) FILTER (kept), 0)::BIGINT,
       max(loaded_at) FILTER (kept) AS last_loaded_at
FROM judged
GROUP BY dt
