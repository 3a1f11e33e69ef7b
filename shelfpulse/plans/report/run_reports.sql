-- The full report of each run, with card data from the landed pages.
-- uses: run_verdicts, manager_lookup_load, last_cards
SELECT run, item_id, v.listing_id, business_group, department, product_group, season, brand, group_owner,
       coalesce(m.manager, 'Unassigned') AS manager, collection, impressions, clicks, orders, ctr, cr, stock_qty,
       coverage_pct::DOUBLE / 100 AS size_coverage, eligible, verdict, ctr_band, cr_band, group_verdict,
       group_ctr_band, group_cr_band, greatest(coalesce(photo_count, 0) - 2, 0) AS extra_photos,
       coalesce(c.card_created, '') AS card_created
FROM run_verdicts v
LEFT JOIN manager_lookup_load m
    ON group_key = lower(nfc_normalize(regexp_replace(product_group, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')))
LEFT JOIN last_cards c ON c.listing_id = v.listing_id
