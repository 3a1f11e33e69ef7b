-- uses: goods_rows
SELECT item_id, attribute, count(DISTINCT value) AS value_count, min(value) AS least_value,
       max(value) AS greatest_value
FROM goods_rows
UNPIVOT (value FOR attribute IN (business_group, department, group_code, group_name, season, brand, buyer, collection))
GROUP BY item_id, attribute
HAVING count(DISTINCT value) > 1
