-- uses: run_verdicts
SELECT item_id, product_group, ctr, cr, eligible, verdict, ctr_band, cr_band, group_verdict, group_ctr_band,
       group_cr_band
FROM run_verdicts
WHERE run = 'default'
