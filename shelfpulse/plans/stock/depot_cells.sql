-- One row per depot and line of the depot sheets; qty is null where the cell is not readable.
-- uses: sheet_lines
SELECT item_id, size, stock_type, 'wh' || n AS depot, trim(fields[n + 3], ' ') AS cell,
       CASE WHEN regexp_full_match(cell, '[+-]?[0-9]{1,9}(\.[0-9]+)?') THEN cell::DOUBLE END AS qty
FROM (
    SELECT upper(rtrim(fields[1], ' ')) AS item_id, upper(rtrim(fields[2], ' ')) AS size,
           coalesce(fields[3], '') AS stock_type, fields, unnest(range(1, 8)) AS n
    FROM sheet_lines
    WHERE kind = 'depot_stock' AND line_no > 1
)
WHERE item_id <> ''
