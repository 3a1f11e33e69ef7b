-- Pairs of item and listing on the main marketplace. The listing may be null.
SELECT DISTINCT upper(rtrim(item_id, ' ')) AS item_id, listing_id
FROM listings
WHERE marketplace = 'alpha' AND item_id IS NOT NULL
