-- uses: stock_rows, primary_listing
WITH daily AS (
    SELECT item_id, dt, sum(qty) AS qty FROM stock_rows WHERE marketplace = 'alpha' AND dt IS NOT NULL GROUP BY ALL
), timeline AS (
    SELECT f.item_id, d.dt, coalesce(s.qty > 0, false) AS in_stock,
           count(*) FILTER (s.qty > 0) OVER (PARTITION BY f.item_id ORDER BY d.dt) AS days_in_stock
    FROM (SELECT item_id, min(dt) AS since FROM daily WHERE qty > 0 AND item_id IS NOT NULL GROUP BY item_id) f
    JOIN (SELECT DISTINCT dt FROM daily) d ON d.dt >= f.since
    LEFT JOIN daily s ON s.item_id = f.item_id AND s.dt = d.dt
), spells AS (
    SELECT item_id, min(dt) AS first_day, max(dt) AS last_day, count(*)::INT AS snapshot_days
    FROM timeline
    WHERE NOT in_stock
    GROUP BY item_id, days_in_stock
)
SELECT s.*, last_day = (SELECT max(dt) FROM daily) AS ongoing,
       (SELECT coalesce(sum(impressions), 0)::BIGINT FROM funnel_daily f
        WHERE f.listing_id = p.listing_id AND f.dt BETWEEN s.first_day AND s.last_day) AS impressions
FROM spells s LEFT JOIN primary_listing p ON p.item_id = s.item_id
