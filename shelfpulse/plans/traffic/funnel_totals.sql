WITH sums AS (
    SELECT listing_id, coalesce(sum(COLUMNS(['impressions', 'clicks', 'carts', 'orders', 'buyouts'])), 0)::BIGINT,
           coalesce(sum(order_amount), 0)::DECIMAL(18, 2) AS order_amount
    FROM funnel_daily
    WHERE listing_id IS NOT NULL AND dt BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
    GROUP BY listing_id
)
SELECT *,
       TRY_CAST(0.01 * coalesce(
           (20000 * clicks + sign(clicks) * abs(impressions)) // nullif(2 * impressions, 0), 0
       ) AS DECIMAL(9, 2)) AS ctr_pct,
       TRY_CAST(0.01 * coalesce(
           (20000 * orders + sign(orders) * abs(clicks)) // nullif(2 * clicks, 0), 0
       ) AS DECIMAL(9, 2)) AS cr_pct
FROM sums
