-- uses: run_verdicts
WITH items AS (SELECT *, lower(product_group) AS label FROM run_verdicts WHERE run = 'default'),
sums AS (
    SELECT CASE WHEN label IS NULL THEN 'overall' ELSE 'group' END AS scope, coalesce(label, '') AS peer_group,
           count(*) FILTER (eligible = 1) AS eligible_count,
           coalesce(sum(impressions * eligible), 0)::BIGINT AS impressions,
           coalesce(sum(clicks * eligible), 0)::BIGINT AS clicks,
           coalesce(sum(orders * eligible), 0)::BIGINT AS orders
    FROM items
    GROUP BY GROUPING SETS ((), (label))
)
SELECT *, clicks / nullif(impressions, 0) AS ctr_benchmark, orders / nullif(clicks, 0) AS cr_benchmark FROM sums
