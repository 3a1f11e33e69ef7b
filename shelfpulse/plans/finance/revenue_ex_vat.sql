-- uses: rated_operations
SELECT operation_date, coalesce(sum(accrual), 0)::DECIMAL(18, 2) AS revenue_gross,
       (0.01 * ((sum(net_numerator) + sign(sum(net_numerator)) * 6710) // 13420)::BIGINT)::DECIMAL(18, 2) AS revenue_net
FROM rated_operations
GROUP BY operation_date
