SELECT date_trunc('week', operation_date)::DATE AS week_start, -coalesce(sum(amount), 0)::DECIMAL(18, 2) AS spend_gross,
       (0.01 * (((spend_gross * 10000)::BIGINT + sign(spend_gross) * 61) // 122))::DECIMAL(18, 2) AS spend_net
FROM settlements
WHERE operation_type = 'promotion'
GROUP BY week_start
