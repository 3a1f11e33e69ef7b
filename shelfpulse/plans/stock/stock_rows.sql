-- Stock rows with clean item ids and sizes.
SELECT * REPLACE (upper(rtrim(item_id, ' ')) AS item_id, upper(rtrim(size, ' ')) AS size) FROM stock_daily
