-- uses: run_verdicts
SELECT item_id, impressions, clicks, orders, stock_qty, eligible, verdict, group_verdict
FROM run_verdicts
WHERE run = 'default'
