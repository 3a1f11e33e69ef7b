WITH lines AS (
    SELECT *, unnest(skus) AS sku, (generate_subscripts(skus, 1) - 1)::INT AS line_no FROM settlements
)
SELECT operation_id, line_no, upper(rtrim(l.item_id, ' ')) AS item_id, sku, operation_type, operation_date,
       max(niche) AS niche
FROM lines JOIN listings l ON l.listing_id = sku
WHERE marketplace = 'beta' AND is_current = 1 AND l.item_id IS NOT NULL
GROUP BY ALL
