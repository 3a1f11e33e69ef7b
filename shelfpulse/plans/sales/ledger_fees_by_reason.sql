-- uses: ledger_rows
SELECT *, (logistics + withheld)::DECIMAL(18, 2) AS fees_gross,
       (0.01 * (((fees_gross * 10000)::BIGINT + sign(fees_gross) * 61) // 122))::DECIMAL(18, 2) AS fees_net
FROM (
    SELECT week_start, reason, count(*) AS fee_count, coalesce(sum(logistics), 0)::DECIMAL(18, 2) AS logistics,
           -coalesce(sum(payout), 0)::DECIMAL(18, 2) AS withheld
    FROM ledger_rows
    WHERE doc_type IS NULL OR trim(doc_type, ' ') = ''
    GROUP BY week_start, reason
)
