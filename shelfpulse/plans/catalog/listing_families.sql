-- uses: main_links, funnel_totals
WITH RECURSIVE reach(item_id, relative) AS (
    SELECT item_id, item_id FROM main_links WHERE listing_id IS NOT NULL
    UNION
    SELECT r.item_id, b.item_id
    FROM reach r JOIN main_links a ON a.item_id = r.relative JOIN main_links b ON b.listing_id = a.listing_id
), members AS (
    SELECT item_id, min(relative) AS family_id, count(*) AS item_count FROM reach GROUP BY item_id
), families AS (
    SELECT family_id, count(listing_id) AS listing_count, coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM (SELECT DISTINCT family_id, listing_id FROM members JOIN main_links USING (item_id))
    LEFT JOIN funnel_totals USING (listing_id)
    GROUP BY family_id
)
SELECT item_id, family_id, item_count, listing_count, impressions FROM members JOIN families USING (family_id)
