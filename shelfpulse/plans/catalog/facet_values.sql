-- uses: goods_rows
WITH stripped AS (
    SELECT DISTINCT facet, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS value
    FROM goods_rows
    UNPIVOT (raw FOR facet IN (business_group, department, product_group, season, brand, group_owner, collection))
)
SELECT facet, value,
       row_number() OVER (PARTITION BY facet ORDER BY value) AS value_no,
       count(*) OVER (PARTITION BY facet) AS value_count
FROM stripped
WHERE value <> ''
