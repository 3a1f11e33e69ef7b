-- uses: ledger_rows
SELECT item_id, coalesce(sum(discounted_price), 0)::DECIMAL(18, 2) AS commission_base,
       round(coalesce(sum(discounted_price * commission_pct), 0) * 0.01, 2)::DECIMAL(18, 2) AS commission
FROM ledger_rows
GROUP BY item_id
