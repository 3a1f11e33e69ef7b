SELECT operation_date, count(*) FILTER (operation_type = 'delivered') AS deliveries,
       sum(CASE WHEN operation_type = 'delivered' THEN 1 ELSE -1 END)::BIGINT AS net_units,
       deliveries - count(*) FILTER (operation_type IN ('returned', 'reversed')) AS goods_net_units
FROM settlements
GROUP BY operation_date
