-- uses: catalog_metrics, inbound_lines, depot_stock_totals
WITH on_the_way AS (
    SELECT item_id, sum(units) AS units
    FROM inbound_lines
    WHERE marketplace = 'alpha' AND snapshot_at = (SELECT max(dropped_at) FROM dropped_files WHERE kind = 'inbound')
    GROUP BY item_id
)
SELECT item_id, m.orders, stock_qty, coalesce(units, 0)::BIGINT AS inbound_qty, coalesce(d.depot_qty, 0) AS depot_qty,
       CASE WHEN m.orders > 0 THEN 7 * stock_qty / m.orders END AS days_of_cover,
       CASE WHEN m.orders > 0 THEN 7 * (stock_qty + inbound_qty) / m.orders END AS days_with_inbound
FROM catalog_metrics m LEFT JOIN on_the_way USING (item_id) LEFT JOIN depot_stock_totals d USING (item_id)
