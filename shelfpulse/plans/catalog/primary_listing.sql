-- uses: main_links
SELECT item_id, min(listing_id) AS listing_id FROM main_links GROUP BY item_id
