WITH snapshots AS (
    SELECT marketplace, warehouse, dt, count(*) AS row_count, count(DISTINCT upper(rtrim(item_id, ' '))) AS item_count,
           coalesce(sum(qty), 0)::BIGINT AS total_qty
    FROM stock_daily
    WHERE dt IS NOT NULL AND rtrim(item_id, ' ') <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER earlier AS usual_rows,
           quantile_disc(item_count, 0.5) OVER earlier AS usual_items,
           lead(dt) OVER (PARTITION BY marketplace, warehouse ORDER BY dt) AS next_dt
    FROM snapshots
    WINDOW earlier AS (PARTITION BY marketplace, warehouse ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (next_dt),
       (SELECT count(DISTINCT later.dt) FROM snapshots later
        WHERE later.marketplace = c.marketplace AND later.dt > c.dt AND (later.dt < c.next_dt OR c.next_dt IS NULL)
       )::INT AS missed_after,
       CASE WHEN usual_items IS NULL THEN 'first'
            WHEN 2 * item_count < usual_items THEN 'partial'
            WHEN 5 * row_count::HUGEINT * usual_items >= 9 * usual_rows::HUGEINT * item_count THEN 'doubled'
            ELSE 'whole' END AS status
FROM compared c
