-- uses: run_verdicts
WITH items AS (SELECT *, coalesce(verdict, 'undefined') AS label FROM run_verdicts WHERE run = 'default')
SELECT coalesce(label, 'all') AS scope, count(*) AS item_count, count(*) FILTER (eligible = 1) AS eligible_count,
       coalesce(sum(i.impressions), 0)::BIGINT AS impressions, coalesce(sum(i.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(i.orders), 0)::BIGINT AS orders,
       sum(i.clicks) / nullif(sum(i.impressions), 0) AS ctr, sum(i.orders) / nullif(sum(i.clicks), 0) AS cr
FROM items i
GROUP BY GROUPING SETS ((), (label))
