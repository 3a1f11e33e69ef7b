-- uses: ledger_rows
SELECT item_id, week_start, coalesce(sum(qty) FILTER (sign = 1), 0)::BIGINT AS sold_units,
       coalesce(sum(qty) FILTER (sign = -1), 0)::BIGINT AS returned_units,
       coalesce(sum(sign * qty), 0)::BIGINT AS net_units
FROM ledger_rows
GROUP BY item_id, week_start
