-- Ledger documents with a clean item id, their week, and a sign: 1 for a sale, -1 for a return, else 0.
SELECT * REPLACE (upper(rtrim(item_id, ' ')) AS item_id), date_trunc('week', sale_date)::DATE AS week_start,
       CASE doc_type WHEN 'sale' THEN 1 WHEN 'return' THEN -1 ELSE 0 END AS sign
FROM sale_ledger
