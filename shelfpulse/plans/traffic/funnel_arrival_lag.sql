WITH lags AS (
    SELECT (loaded_at::DATE - dt)::INT AS lag_days, count(*) AS row_count,
           coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM funnel_daily
    WHERE dt IS NOT NULL
    GROUP BY lag_days
)
SELECT *, sum(impressions) OVER (ORDER BY lag_days) / nullif(sum(impressions) OVER (), 0) AS arrived_share FROM lags
