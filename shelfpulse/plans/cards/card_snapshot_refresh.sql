-- uses: catalog_metrics, last_cards
SELECT DISTINCT listing_id, coalesce(c.photo_count, 0) AS photo_count, coalesce(c.created_at, '') AS created_at
FROM catalog_metrics LEFT JOIN last_cards c USING (listing_id)
WHERE listing_id IS NOT NULL
