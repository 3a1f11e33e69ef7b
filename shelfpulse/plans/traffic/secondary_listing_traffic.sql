-- uses: main_links, funnel_totals
WITH links AS (
    SELECT *, listing_id = min(listing_id) OVER (PARTITION BY item_id) AS is_primary
    FROM main_links LEFT JOIN funnel_totals USING (listing_id)
    WHERE listing_id IS NOT NULL
)
SELECT item_id, count(*) AS listing_count, min(listing_id) AS primary_listing,
       coalesce(sum(impressions) FILTER (is_primary), 0)::BIGINT AS primary_impressions,
       coalesce(sum(impressions) FILTER (NOT is_primary), 0)::BIGINT AS other_impressions,
       coalesce(sum(orders) FILTER (NOT is_primary), 0)::BIGINT AS other_orders,
       other_impressions / nullif(primary_impressions + other_impressions, 0) AS missed_share
FROM links
GROUP BY item_id
HAVING count(*) > 1
