-- uses: main_links, ledger_rows, stock_rows, cost_history_merge
WITH traffic AS (
    SELECT item_id, dt, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(orders) AS orders,
           (sum(order_amount) FILTER (orders > 0))::DOUBLE / sum(orders) FILTER (orders > 0) AS price
    FROM funnel_daily
    JOIN (SELECT listing_id, min(item_id) AS item_id FROM main_links GROUP BY listing_id) USING (listing_id)
    GROUP BY item_id, dt
), held AS (
    SELECT item_id, dt, sum(qty) AS qty FROM stock_rows WHERE marketplace = 'alpha' GROUP BY item_id, dt
), sold AS (
    SELECT item_id, sale_date AS dt, sum(sign * qty) AS units, sum(logistics) AS logistics,
           sum(CASE WHEN sign = -1 THEN -payout ELSE payout END) AS payout
    FROM ledger_rows GROUP BY item_id, sale_date
), costs AS (
    SELECT item_id, dt, max(CASE WHEN cost_net > 0 THEN cost_net::DOUBLE ELSE cost_gross::DOUBLE / 1.22 END) AS cost
    FROM cost_history_merge WHERE partner = 'alpha' GROUP BY item_id, dt HAVING cost > 0
), days AS (
    FROM traffic FULL JOIN held USING (item_id, dt) FULL JOIN sold USING (item_id, dt)
    WHERE item_id IS NOT NULL AND dt IS NOT NULL
)
SELECT d.item_id, d.dt, coalesce(d.impressions, 0)::BIGINT AS impressions, coalesce(d.clicks, 0)::BIGINT AS clicks,
       coalesce(d.orders, 0)::BIGINT AS orders, coalesce(units, 0)::BIGINT AS net_units,
       coalesce(payout, 0)::DECIMAL(18, 2) AS net_payout, coalesce(d.logistics, 0)::DECIMAL(18, 2) AS logistics,
       CASE WHEN d.dt IN (SELECT dt FROM held) THEN coalesce(qty, 0) END::BIGINT AS stock_qty, p.price, cost AS unit_cost
FROM days d
ASOF LEFT JOIN (FROM traffic WHERE price IS NOT NULL) p ON p.item_id = d.item_id AND d.dt >= p.dt
ASOF LEFT JOIN costs c ON c.item_id = d.item_id AND d.dt >= c.dt
