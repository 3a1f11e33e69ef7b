-- The base query of each run. Percentages are rounded in integers, which is exact.
-- uses: report_runs, goods_rows, catalog_sizes, primary_listing, stock_rows
WITH items AS (
    SELECT run, last_day, item_id, max(business_group) AS business_group, max(department) AS department,
           max(product_group) AS product_group, max(season) AS season, max(brand) AS brand,
           max(CASE WHEN run IN ('activity_in_stock', 'stock_only') THEN buyer ELSE group_owner END) AS group_owner,
           max(collection) AS collection, count(DISTINCT nullif(size, '')) AS named_sizes
    FROM goods_rows JOIN catalog_sizes USING (item_id)
    JOIN report_runs ON run <> 'filtered'
        OR (business_group IN ('Apparel', 'Kidswear', 'Footwear') AND collection IN ('SS26', 'Core'))
    GROUP BY run, last_day, item_id
), stock AS (
    SELECT run, last_day, item_id, max(qty) > 0 AS had_units, sum(qty) FILTER (dt = last_day) AS closing_qty,
           CASE WHEN run = 'stock_only' THEN count(DISTINCT size) FILTER (dt = last_day AND qty > 0)
                WHEN run LIKE 'activity%' THEN greatest(
                    count(DISTINCT nullif(size, '')) FILTER (dt = last_day AND qty > 0),
                    least(count(*) FILTER (dt = last_day AND qty > 0), 1))
                ELSE greatest(
                    count(DISTINCT nullif(size, '')) FILTER (dt = last_day), least(count(*) FILTER (dt = last_day), 1))
           END AS sizes
    FROM stock_rows JOIN report_runs ON dt BETWEEN first_day AND last_day
    WHERE marketplace = 'alpha'
    GROUP BY run, last_day, item_id
), traffic AS (
    SELECT run, last_day, listing_id, sum(impressions) AS shown, sum(clicks) AS clicked, sum(f.orders) AS ordered
    FROM funnel_daily f JOIN report_runs ON dt BETWEEN first_day AND last_day
    GROUP BY run, last_day, listing_id
), seen AS (
    SELECT DISTINCT run, last_day, item_id, true AS had_traffic FROM traffic JOIN main_links USING (listing_id)
), joined AS (
    SELECT i.*, p.listing_id, coalesce(shown, 0)::BIGINT AS impressions, coalesce(clicked, 0)::BIGINT AS clicks,
           coalesce(ordered, 0)::BIGINT AS orders, coalesce(closing_qty, 0)::BIGINT AS stock_qty,
           coalesce(sizes, 0) AS stocked, greatest(named_sizes, (run <> 'stock_only')::INT) AS offered
    FROM items i
    LEFT JOIN primary_listing p USING (item_id)
    LEFT JOIN stock s USING (run, last_day, item_id)
    LEFT JOIN seen USING (run, last_day, item_id)
    LEFT JOIN traffic USING (run, last_day, listing_id)
    WHERE CASE run WHEN 'activity' THEN s.item_id IS NOT NULL OR had_traffic
                   WHEN 'activity_in_stock' THEN had_units OR had_traffic
                   WHEN 'stock_only' THEN had_units
                   ELSE p.item_id IS NOT NULL AND (closing_qty > 0 OR shown > 0 OR clicked > 0 OR ordered > 0) END
)
SELECT run, last_day, item_id, listing_id, business_group, department, product_group, season, brand, group_owner,
       collection, impressions, clicks, orders,
       TRY_CAST(0.01 * coalesce(
           (20000 * clicks + sign(clicks) * abs(impressions)) // nullif(2 * impressions, 0), 0
       ) AS DECIMAL(9, 2)) AS ctr_pct,
       TRY_CAST(0.01 * coalesce(
           (20000 * orders + sign(orders) * abs(clicks)) // nullif(2 * clicks, 0), 0
       ) AS DECIMAL(9, 2)) AS cr_pct,
       stock_qty,
       TRY_CAST(0.01 * coalesce((20000 * stocked + offered) // nullif(2 * offered, 0), 0) AS DECIMAL(9, 2))
           AS coverage_pct
FROM joined
