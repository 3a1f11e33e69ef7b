-- uses: stock_rows
SELECT marketplace, item_id, coalesce(sum(qty), 0)::BIGINT AS stock_qty,
       greatest(count(DISTINCT nullif(size, '')), 1) AS listed_sizes,
       CASE WHEN max(qty) > 0 THEN greatest(count(DISTINCT nullif(size, '')) FILTER (qty > 0), 1) ELSE 0 END
           AS stocked_sizes
FROM stock_rows
WHERE dt = DATE '2026-04-12' AND item_id IS NOT NULL
GROUP BY marketplace, item_id
