-- uses: goods_rows, catalog_sizes
SELECT item_id, max(business_group) AS business_group, max(department) AS department,
       max(product_group) AS product_group, max(season) AS season, max(brand) AS brand,
       max(group_owner) AS group_owner, max(collection) AS collection,
       greatest(count(DISTINCT nullif(size, '')), 1) AS catalog_sizes
FROM goods_rows JOIN catalog_sizes USING (item_id)
GROUP BY item_id
