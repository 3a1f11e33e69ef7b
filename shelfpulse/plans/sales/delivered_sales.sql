SELECT order_date, count(*) AS sale_count, coalesce(sum(unit_price), 0)::DECIMAL(18, 2) AS sales_amount
FROM postings
WHERE marketplace = 'gamma' AND status = 'delivered'
GROUP BY order_date
