WITH weeks AS (
    SELECT listing_id, date_trunc('week', dt)::DATE AS week_start,
           coalesce(sum(COLUMNS(['impressions', 'clicks', 'orders'])), 0)::BIGINT,
           count(*) FILTER (loaded_at::DATE > date_trunc('week', dt)::DATE + 7) AS late_rows
    FROM funnel_daily
    WHERE listing_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY listing_id, week_start
)
SELECT * EXCLUDE (late_rows), coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(orders / nullif(clicks, 0), 0) AS cr, late_rows
FROM weeks
