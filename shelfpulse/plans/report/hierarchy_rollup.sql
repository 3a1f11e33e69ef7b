-- uses: run_verdicts
SELECT (3 - grouping(business_group) - grouping(department) - grouping(product_group))::INT AS depth,
       business_group, department, product_group, count(*) AS item_count,
       count(*) FILTER (verdict = 'review') AS review_count, sum(v.impressions)::BIGINT AS impressions,
       sum(v.clicks)::BIGINT AS clicks, sum(v.orders)::BIGINT AS orders, sum(v.stock_qty)::BIGINT AS stock_qty,
       sum(v.clicks) / nullif(sum(v.impressions), 0) AS ctr, sum(v.orders) / nullif(sum(v.clicks), 0) AS cr
FROM run_verdicts v
WHERE run = 'default'
GROUP BY ROLLUP (business_group, department, product_group)
HAVING count(*) > 0
