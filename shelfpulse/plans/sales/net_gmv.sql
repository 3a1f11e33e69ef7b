-- uses: ledger_rows
SELECT sale_date, coalesce(sum(retail_price) FILTER (sign = 1), 0)::DECIMAL(18, 2) AS sales_gmv,
       coalesce(sum(retail_price) FILTER (sign = -1), 0)::DECIMAL(18, 2) AS returns_gmv,
       coalesce(sum(sign * retail_price), 0)::DECIMAL(18, 2) AS net_gmv
FROM ledger_rows
GROUP BY sale_date
