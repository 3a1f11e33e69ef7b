-- uses: ledger_rows
SELECT sale_date, item_id, coalesce(sum(qty), 0)::BIGINT AS units,
       coalesce(sum(retail_price), 0)::DOUBLE / nullif(units, 0) AS avg_price
FROM ledger_rows
WHERE sign = 1
GROUP BY sale_date, item_id
