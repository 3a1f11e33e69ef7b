-- uses: stock_rows
SELECT marketplace, item_id, dt, coalesce(sum(qty), 0)::BIGINT AS stock_qty, stock_qty < 10 AS below_minimum
FROM stock_rows
WHERE item_id IS NOT NULL AND dt IS NOT NULL
GROUP BY marketplace, item_id, dt
QUALIFY dt = max(dt) OVER (PARTITION BY marketplace, item_id)
