-- uses: run_metrics
SELECT * EXCLUDE (run, last_day) FROM run_metrics WHERE run = 'activity_in_stock'
