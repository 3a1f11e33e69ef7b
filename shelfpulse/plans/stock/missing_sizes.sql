-- uses: catalog_metrics, depot_cells
WITH expected AS (
    SELECT m.item_id, coalesce(s.size, '') AS size, m.impressions
    FROM catalog_metrics m LEFT JOIN catalog_sizes s ON s.item_id = m.item_id AND s.size <> ''
), stocked AS (
    SELECT DISTINCT item_id, coalesce(size, '') AS size, dt FROM stock_rows WHERE marketplace = 'alpha' AND qty > 0
)
SELECT e.*,
       (SELECT max(dt) FROM stocked s
        WHERE s.item_id = e.item_id AND s.size = e.size AND dt < DATE '2026-04-12') AS last_in_stock,
       (SELECT coalesce(sum(qty), 0) FROM depot_cells d WHERE d.item_id = e.item_id AND d.size = e.size) AS depot_qty
FROM expected e
WHERE NOT EXISTS (FROM stocked s WHERE s.item_id = e.item_id AND s.size = e.size AND dt = DATE '2026-04-12')
