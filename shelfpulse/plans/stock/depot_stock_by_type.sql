-- uses: depot_cells
SELECT depot, stock_type, coalesce(sum(qty), 0) AS depot_qty, count(DISTINCT item_id) FILTER (qty > 0) AS item_count,
       count(*) FILTER (qty IS NULL AND cell <> '') AS bad_cells
FROM depot_cells
GROUP BY depot, stock_type
