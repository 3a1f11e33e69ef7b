-- The sizes of the main entity's barcodes; '' stands for no size.
SELECT DISTINCT upper(rtrim(item_id, ' ')) AS item_id, coalesce(upper(rtrim(size, ' ')), '') AS size
FROM barcodes
WHERE entity = 'main'
