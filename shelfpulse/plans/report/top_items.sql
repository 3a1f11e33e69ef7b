-- uses: outlier_report
SELECT row_number() OVER (ORDER BY impressions DESC, item_id)::INT AS rank_no, item_id, listing_id, impressions,
       extra_photos
FROM outlier_report
QUALIFY rank_no <= 10
