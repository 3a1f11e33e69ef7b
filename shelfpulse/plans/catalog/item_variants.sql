-- uses: item_dimension
SELECT item_id, s.size, d.* EXCLUDE (item_id, catalog_sizes)
FROM item_dimension d JOIN catalog_sizes s USING (item_id)
