-- uses: ledger_rows
SELECT warehouse, count(*) AS row_count, coalesce(sum(qty) FILTER (sign = 1), 0)::BIGINT AS sold_units,
       coalesce(sum(qty) FILTER (sign = -1), 0)::BIGINT AS returned_units,
       coalesce(sum(CASE WHEN sign = -1 THEN -payout ELSE payout END), 0)::DECIMAL(18, 2) AS net_payout,
       coalesce(sum(logistics), 0)::DECIMAL(18, 2) AS logistics
FROM ledger_rows
GROUP BY warehouse
