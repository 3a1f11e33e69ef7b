WITH ordered AS (
    SELECT posting_id, count(*) AS n, sum(unit_price * qty) FILTER (status = 'delivered') AS worth, max(order_date) AS day
    FROM postings WHERE marketplace = 'beta' GROUP BY posting_id
), settled AS (
    SELECT posting_id, count(*) AS n, sum(accrual) AS worth, max(operation_date) AS day
    FROM settlements WHERE operation_type IN ('delivered', 'returned', 'reversed') GROUP BY posting_id
)
SELECT posting_id, coalesce(ordered.n, 0) AS line_count, coalesce(settled.n, 0) AS operation_count,
       coalesce(ordered.worth, 0)::DECIMAL(18, 2) AS due_amount, coalesce(settled.worth, 0)::DECIMAL(18, 2) AS settled_amount,
       (settled_amount - due_amount)::DECIMAL(18, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_order' WHEN difference = 0 THEN 'agreed'
            WHEN operation_count = 0 THEN 'unsettled' ELSE 'mismatch' END AS outcome,
       greatest(ordered.day, settled.day) AS last_date, coalesce(last_date < DATE '2026-04-06', false) AS is_mature
FROM ordered FULL JOIN settled USING (posting_id)
WHERE posting_id IS NOT NULL
