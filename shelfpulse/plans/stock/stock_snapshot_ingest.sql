-- uses: stock_rows
WITH judged AS (SELECT *, dt IS NOT NULL AND coalesce(item_id, '') <> '' AS kept FROM stock_rows)
SELECT marketplace, dt, count(*) FILTER (kept) AS stored_rows, count(*) FILTER (NOT kept) AS rejected_rows,
       count(DISTINCT item_id) FILTER (kept) AS item_count,
       coalesce(sum(qty) FILTER (kept), 0)::BIGINT AS total_qty,
       (dt - lag(dt) OVER (PARTITION BY marketplace ORDER BY dt))::INT AS days_since_previous
FROM judged
GROUP BY marketplace, dt
