SELECT upper(rtrim(item_id, ' ')) AS item_id, dt, loaded_at,
       CASE WHEN cost_net > 0 THEN cost_net::DOUBLE ELSE cost_gross::DOUBLE / 1.22 END AS unit_cost,
       CASE WHEN cost_net > 0 THEN 'net' WHEN cost_gross IS NULL THEN 'none' ELSE 'gross' END AS cost_source
FROM unit_costs
WHERE partner = 'beta'
