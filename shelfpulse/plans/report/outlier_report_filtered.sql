-- uses: run_reports
SELECT * EXCLUDE (run) FROM run_reports WHERE run = 'filtered' ORDER BY impressions DESC, item_id
