WITH catalog AS (SELECT upper(rtrim(item_id, ' ')) FROM assortment),
listed AS (SELECT DISTINCT marketplace, upper(rtrim(item_id, ' ')) AS item FROM listings WHERE item_id IS NOT NULL),
checked(link, matched) AS (
    SELECT 'funnel_listing', listing_id IN (SELECT listing_id FROM listings WHERE marketplace = 'alpha')
    FROM funnel_daily
    UNION ALL SELECT 'stock_item', upper(rtrim(item_id, ' ')) IN (FROM catalog) FROM stock_daily
    UNION ALL SELECT 'ledger_item', upper(rtrim(item_id, ' ')) IN (FROM catalog) FROM sale_ledger
    UNION ALL
    SELECT marketplace || '_cost',
           EXISTS (FROM unit_costs c WHERE c.partner = marketplace AND upper(rtrim(c.item_id, ' ')) = item)
    FROM listed
)
SELECT l.link, count(c.link) AS left_count, count(*) FILTER (matched) AS matched_count,
       matched_count / nullif(left_count, 0) AS match_share
FROM unnest(['funnel_listing', 'stock_item', 'ledger_item', 'alpha_cost', 'beta_cost']) l(link)
LEFT JOIN checked c ON c.link = l.link
GROUP BY l.link
