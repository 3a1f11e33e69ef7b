-- uses: stock_rows, main_links
SELECT item_id FROM stock_rows
WHERE marketplace = 'alpha' AND item_id IS NOT NULL AND dt BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
UNION
SELECT item_id FROM main_links JOIN funnel_daily USING (listing_id)
WHERE dt BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
