SELECT operation_id, s.posting_id, count(p.posting_id) AS line_count,
       CASE WHEN line_count > 0 THEN coalesce(sum(cost * qty), 0) END::DECIMAL(18, 2) AS goods_cost,
       CASE WHEN bool_and(regexp_full_match(coalesce(vat, ''), ' *\+?0*10 *')) THEN 10 ELSE 22 END AS vat_pct
FROM settlements s
LEFT JOIN postings p
    ON p.posting_id = s.posting_id
   AND p.loaded_at BETWEEN s.loaded_at - INTERVAL 336 HOUR AND s.loaded_at + INTERVAL 336 HOUR
WHERE operation_type = 'delivered'
GROUP BY operation_id, s.posting_id
