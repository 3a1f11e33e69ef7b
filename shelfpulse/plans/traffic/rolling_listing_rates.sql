WITH daily AS (
    SELECT listing_id, dt, coalesce(sum(COLUMNS(['impressions', 'clicks', 'orders'])), 0) FROM funnel_daily GROUP BY ALL
), spans AS (
    SELECT a.listing_id, a.dt,
           sum(b.impressions) FILTER (a.dt - b.dt < 7)::BIGINT AS impressions,
           sum(b.clicks) FILTER (a.dt - b.dt < 7)::BIGINT AS clicks,
           sum(b.orders) FILTER (a.dt - b.dt < 7)::BIGINT AS orders,
           sum(b.impressions) FILTER (a.dt - b.dt >= 7) AS old_impressions,
           sum(b.clicks) FILTER (a.dt - b.dt >= 7) AS old_clicks
    FROM daily a JOIN daily b ON b.listing_id = a.listing_id AND b.dt BETWEEN a.dt - 13 AND a.dt
    GROUP BY a.listing_id, a.dt
)
SELECT listing_id, dt, impressions, clicks, orders, coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(orders / nullif(clicks, 0), 0) AS cr, old_clicks / nullif(old_impressions, 0) AS previous_ctr,
       coalesce(impressions >= 1200 AND old_impressions >= 1200 AND ctr < previous_ctr / 2, false) AS ctr_drop
FROM spans
