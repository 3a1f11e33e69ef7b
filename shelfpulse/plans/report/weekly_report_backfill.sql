-- uses: run_verdicts
SELECT last_day + 1 AS report_date, item_id, listing_id, product_group, impressions, clicks, orders, stock_qty,
       eligible, verdict, group_verdict
FROM run_verdicts
WHERE run = 'weekly'
