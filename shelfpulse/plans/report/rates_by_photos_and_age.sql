-- uses: outlier_report
WITH aged AS (
    SELECT *, CASE WHEN regexp_full_match(card_created, '\d\d\.\d\d\.\d{4}') AND card_created NOT LIKE '%0000'
                   THEN DATE '2026-04-13' - try_strptime(card_created, '%d.%m.%Y')::DATE END AS age
    FROM outlier_report
    WHERE eligible = 1
)
SELECT extra_photos,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN 'new' WHEN age < 180 THEN 'recent' ELSE 'old' END
           AS age_band,
       count(*) AS item_count, count(*) FILTER (verdict = 'review') AS review_count,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr, sum(orders) / nullif(sum(clicks), 0) AS cr
FROM aged
GROUP BY extra_photos, age_band
