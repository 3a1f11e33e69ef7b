-- uses: goods_rows
WITH owned AS (
    SELECT DISTINCT item_id, group_code, brand, group_owner,
           (SELECT max(manager_name) FROM group_owners o
            WHERE o.group_code = g.group_code AND o.brand = g.brand) AS brand_owner
    FROM goods_rows g
)
SELECT item_id, group_code, brand, brand_owner, group_owner, coalesce(brand_owner <> group_owner, false) AS differs
FROM owned
