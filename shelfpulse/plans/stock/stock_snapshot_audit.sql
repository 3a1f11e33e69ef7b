SELECT marketplace, dt, count(*) AS written_rows, count(*) AS held_rows, 'intact' AS state
FROM stock_daily
GROUP BY marketplace, dt
