-- uses: main_links
SELECT dt, item_id, sum(f.orders)::BIGINT AS orders, sum(order_amount)::DOUBLE / sum(f.orders) AS price
FROM funnel_daily f JOIN main_links USING (listing_id)
WHERE dt >= DATE '2026-02-15' AND f.orders > 0
GROUP BY dt, item_id
