-- Costs are counted with VAT in ten-thousandths, so that dividing by 122 gives cents without VAT.
-- uses: ledger_rows, cost_history_merge
WITH costs AS (
    SELECT item_id, dt, max(CASE WHEN cost_net > 0 THEN cost_net * 12200 ELSE cost_gross * 10000 END)::BIGINT AS cost
    FROM cost_history_merge
    WHERE partner = 'alpha'
    GROUP BY item_id, dt
    HAVING cost > 0
), items AS (
    SELECT l.item_id, coalesce(sum(sign * qty), 0)::BIGINT AS net_units,
           coalesce(sum(CASE WHEN sign = -1 THEN -payout ELSE payout END), 0)::DECIMAL(18, 2) AS net_payout,
           coalesce(sum(l.logistics), 0)::DECIMAL(18, 2) AS logistics,
           count(*) FILTER (sign * qty <> 0 AND cost IS NULL) AS uncosted_rows,
           coalesce(sum(sign * qty * cost), 0)::BIGINT AS goods
    FROM ledger_rows l ASOF LEFT JOIN costs c ON c.item_id = l.item_id AND l.sale_date >= c.dt
    WHERE l.item_id IS NOT NULL
    GROUP BY l.item_id
)
SELECT * EXCLUDE (goods, rest), (0.01 * ((goods + sign(goods) * 61) // 122))::DECIMAL(18, 2) AS goods_cost,
       CASE WHEN uncosted_rows = 0 THEN 0.01 * ((rest + sign(rest) * 61) // 122) END::DECIMAL(18, 2) AS margin
FROM (SELECT *, ((net_payout - logistics) * 10000)::BIGINT - goods AS rest FROM items)
