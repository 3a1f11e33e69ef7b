-- uses: rated_operations
SELECT (DATE '2026-04-13' - operation_date)::INT AS age_days, age_days > 7 AS is_mature, count(*) AS operation_count,
       count(posting_cost) AS matched_count, matched_count / operation_count AS match_share
FROM rated_operations
WHERE posting_id IS NOT NULL AND operation_date IS NOT NULL
GROUP BY operation_date
