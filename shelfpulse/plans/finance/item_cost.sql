-- uses: cost_history_merge
SELECT partner, item_id, count(cost) AS cost_count, avg(cost) AS avg_cost, max(cost) AS max_cost
FROM (
    SELECT *, CASE WHEN cost_net > 0 THEN cost_net::DOUBLE ELSE cost_gross::DOUBLE / 1.22 END AS cost
    FROM cost_history_merge
)
WHERE item_id IS NOT NULL
GROUP BY partner, item_id
