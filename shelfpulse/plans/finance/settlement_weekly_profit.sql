-- uses: rated_operations
WITH weeks AS (
    SELECT week_start, sum(net_numerator) AS revenue,
           (-10000 * coalesce(sum(commission), 0))::BIGINT AS commission,
           (-10000 * coalesce(sum(amount) FILTER (booked_fee), 0))::BIGINT AS acquiring,
           (-10000 * coalesce(sum(amount) FILTER (operation_type = 'promotion'), 0))::BIGINT AS promo,
           coalesce(sum(posting_cost) FILTER (operation_type = 'delivered'), 0)
               - coalesce(sum(posting_cost) FILTER (operation_type IN ('returned', 'reversed')), 0) AS goods,
           count(*) FILTER (operation_type IN ('delivered', 'returned', 'reversed') AND posting_cost IS NULL)
               AS unmatched_count
    FROM rated_operations
    GROUP BY week_start
)
SELECT week_start, (0.01 * ((revenue + sign(revenue) * 6710) // 13420)::BIGINT)::DECIMAL(18, 2) AS revenue_net,
       (0.01 * ((commission + sign(commission) * 61) // 122))::DECIMAL(18, 2) AS commission_net,
       (0.01 * ((acquiring + sign(acquiring) * 61) // 122))::DECIMAL(18, 2) AS acquiring_net,
       (0.01 * ((promo + sign(promo) * 61) // 122))::DECIMAL(18, 2) AS promo_net,
       goods::DECIMAL(18, 2) AS goods_cost, unmatched_count,
       (revenue_net - commission_net - acquiring_net - promo_net - goods_cost)::DECIMAL(18, 2) AS profit
FROM weeks
