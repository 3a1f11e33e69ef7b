SELECT f.operation_id, f.posting_id, f.amount,
       CASE WHEN count(d.operation_id) > 0 THEN 'released' ELSE 'pending' END AS status,
       CASE WHEN count(d.operation_id) > 0 THEN greatest(f.loaded_at, min(d.loaded_at)) END AS released_at
FROM settlements f LEFT JOIN settlements d ON d.posting_id = f.posting_id AND d.operation_type = 'delivered'
WHERE f.operation_type = 'acquiring'
GROUP BY f.operation_id, f.posting_id, f.amount, f.loaded_at
