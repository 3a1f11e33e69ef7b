-- uses: rated_operations
SELECT operation_date, count(*) AS fee_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS fee_amount
FROM rated_operations
WHERE booked_fee
GROUP BY operation_date
