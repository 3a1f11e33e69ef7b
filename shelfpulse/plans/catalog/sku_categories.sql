SELECT upper(trim(item_id, ' ')) AS item_id, listing_id, category, parent_category
FROM listings
WHERE marketplace = 'alpha' AND is_current = 1 AND category IS NOT NULL
