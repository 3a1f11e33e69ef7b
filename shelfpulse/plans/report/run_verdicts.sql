-- The judged items of each run.
-- uses: run_metrics
WITH gated AS (
    SELECT m.*, coalesce(clicks / nullif(impressions, 0), 0) AS ctr, coalesce(orders / nullif(clicks, 0), 0) AS cr,
           CASE WHEN stock_qty < min_stock OR coverage_pct < min_coverage_pct THEN 'low_stock'
                WHEN impressions < min_impressions THEN 'low_impressions' END AS reason,
           (reason IS NULL)::INT AS eligible
    FROM run_metrics m JOIN report_runs USING (run, last_day)
), compared AS (
    SELECT *,
           sum(clicks * eligible) OVER everyone / nullif(sum(impressions * eligible) OVER everyone, 0) AS all_ctr,
           sum(orders * eligible) OVER everyone / nullif(sum(clicks * eligible) OVER everyone, 0) AS all_cr,
           sum(clicks * eligible) OVER peers / nullif(sum(impressions * eligible) OVER peers, 0) AS peer_ctr,
           sum(orders * eligible) OVER peers / nullif(sum(clicks * eligible) OVER peers, 0) AS peer_cr
    FROM gated
    WINDOW everyone AS (PARTITION BY run, last_day), peers AS (PARTITION BY run, last_day, lower(product_group))
)
SELECT *,
       CASE WHEN ctr < all_ctr / 2 THEN 'low' WHEN ctr < all_ctr THEN 'mid' WHEN ctr >= all_ctr THEN 'high' END
           AS ctr_band,
       CASE WHEN cr < all_cr / 2 THEN 'low' WHEN cr < all_cr THEN 'mid' WHEN cr >= all_cr THEN 'high' END AS cr_band,
       CASE WHEN ctr < peer_ctr / 2 THEN 'low' WHEN ctr < peer_ctr THEN 'mid' WHEN ctr >= peer_ctr THEN 'high' END
           AS group_ctr_band,
       CASE WHEN cr < peer_cr / 2 THEN 'low' WHEN cr < peer_cr THEN 'mid' WHEN cr >= peer_cr THEN 'high' END
           AS group_cr_band,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN ctr_band IS NULL OR cr_band IS NULL THEN NULL
            WHEN 'low' IN (ctr_band, cr_band) THEN 'review' ELSE 'normal' END AS verdict,
       CASE WHEN group_ctr_band IS NULL OR group_cr_band IS NULL THEN NULL
            WHEN 'low' IN (group_ctr_band, group_cr_band) THEN 'review' ELSE 'normal' END AS group_verdict
FROM compared
