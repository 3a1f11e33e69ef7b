-- uses: daily_orders_price, item_dimension
WITH centred AS (
    SELECT lower(product_group) AS peer_group, item_id, ln(price) - avg(ln(price)) OVER item AS x,
           ln(orders) - avg(ln(orders)) OVER item AS y
    FROM daily_orders_price JOIN item_dimension USING (item_id)
    WHERE price > 0
    WINDOW item AS (PARTITION BY item_id)
)
SELECT peer_group, count(DISTINCT item_id) AS item_count, count(*) AS day_count,
       CASE WHEN sum(x * x) >= 1e-6 THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity
FROM centred
GROUP BY peer_group
