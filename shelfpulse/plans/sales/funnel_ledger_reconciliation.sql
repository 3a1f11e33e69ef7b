-- uses: main_links, ledger_rows
WITH bought AS (
    SELECT item_id, date_trunc('week', dt)::DATE AS week_start, sum(buyouts) AS units
    FROM funnel_daily
    JOIN (SELECT listing_id, min(item_id) AS item_id FROM main_links GROUP BY listing_id) USING (listing_id)
    GROUP BY ALL
), sold AS (
    SELECT item_id, week_start, sum(qty) AS units FROM ledger_rows WHERE sign = 1 GROUP BY ALL
)
SELECT item_id, week_start, coalesce(bought.units, 0)::BIGINT AS funnel_units,
       coalesce(sold.units, 0)::BIGINT AS ledger_units, ledger_units - funnel_units AS difference,
       difference = 0 OR 200 * abs(difference) < funnel_units AS agrees
FROM bought FULL JOIN sold USING (item_id, week_start)
WHERE item_id IS NOT NULL AND week_start IS NOT NULL
