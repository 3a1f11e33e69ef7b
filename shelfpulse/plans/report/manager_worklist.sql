-- uses: outlier_report
SELECT item_id, manager, row_number() OVER (PARTITION BY manager ORDER BY impressions DESC, item_id) AS priority,
       impressions, orders,
       impressions * (SELECT sum(orders) / sum(impressions) FROM outlier_report WHERE eligible = 1) AS expected_orders,
       coalesce('low' IN (ctr_band, group_ctr_band), false) AS weak_ctr,
       coalesce('low' IN (cr_band, group_cr_band), false) AS weak_cr, extra_photos
FROM outlier_report
WHERE eligible = 1 AND 'review' IN (verdict, group_verdict)
