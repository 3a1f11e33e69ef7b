SELECT partner, dt, upper(rtrim(item_id, ' ')) AS item_id, cost_gross, cost_net, loaded_at
FROM unit_costs
WHERE partner IS NOT NULL AND dt IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partner, dt)
