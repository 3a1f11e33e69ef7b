-- uses: ledger_rows, settlement_items
WITH units(item_id, alpha, beta, gamma) AS (
    SELECT item_id, sign * coalesce(qty, 0), 0, 0 FROM ledger_rows WHERE sign <> 0
    UNION ALL
    SELECT item_id, 0, CASE WHEN operation_type = 'delivered' THEN 1 ELSE -1 END, 0
    FROM settlement_items
    WHERE operation_type IN ('delivered', 'returned', 'reversed')
    UNION ALL
    SELECT upper(rtrim(item_id, ' ')), 0, 0, coalesce(qty, 0)
    FROM postings
    WHERE marketplace = 'gamma' AND status = 'delivered'
)
SELECT item_id, sum(alpha)::BIGINT AS alpha_units, sum(beta)::BIGINT AS beta_units, sum(gamma)::BIGINT AS gamma_units,
       alpha_units + beta_units + gamma_units AS total_units,
       CASE WHEN alpha_units >= greatest(beta_units, gamma_units) THEN 'alpha'
            WHEN beta_units >= gamma_units THEN 'beta' ELSE 'gamma' END AS best_marketplace
FROM units
WHERE item_id IS NOT NULL
GROUP BY item_id
