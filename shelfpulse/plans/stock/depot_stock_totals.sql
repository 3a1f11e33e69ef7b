-- uses: depot_cells
SELECT item_id, coalesce(sum(qty), 0) AS depot_qty, count(*) FILTER (qty IS NULL AND cell <> '') AS bad_cells
FROM depot_cells
GROUP BY item_id
