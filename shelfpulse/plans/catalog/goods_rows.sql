-- Catalog rows of the main entity's goods, with their group label and group owner.
SELECT a.* REPLACE (upper(rtrim(a.item_id, ' ')) AS item_id),
       coalesce(a.group_code, '') || ' ' || coalesce(a.group_name, '') AS product_group,
       (SELECT max(o.manager_name) FROM group_owners o WHERE o.group_code = a.group_code) AS group_owner
FROM assortment a
WHERE a.entity = 'main' AND a.item_class = 'goods' AND a.item_id IS NOT NULL
