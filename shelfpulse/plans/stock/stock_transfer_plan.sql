-- uses: warehouse_stock_placement
WITH stretches AS (
    SELECT item_id, warehouse, surplus,
           sum(abs(surplus)) OVER (PARTITION BY item_id, sign(surplus) ORDER BY abs(surplus) DESC, warehouse) AS high,
           high - abs(surplus) AS low
    FROM warehouse_stock_placement
)
SELECT item_id, giver.warehouse AS from_warehouse, taker.warehouse AS to_warehouse,
       (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS units
FROM stretches giver JOIN stretches taker USING (item_id)
WHERE giver.surplus > 0 AND taker.surplus < 0 AND giver.low < taker.high AND taker.low < giver.high
