-- uses: weekly_report_backfill
WITH flagged AS (
    SELECT *,
           lag(report_date) OVER (PARTITION BY item_id ORDER BY report_date) IS DISTINCT FROM report_date - 7 AS starts
    FROM weekly_report_backfill
    WHERE verdict = 'review'
), streaks AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY item_id ORDER BY report_date) AS streak FROM flagged
)
SELECT item_id, min(report_date) AS first_report, max(report_date) AS last_report, count(*)::INT AS weeks,
       sum(impressions)::BIGINT AS impressions, max(report_date) = DATE '2026-04-13' AS ongoing
FROM streaks
GROUP BY item_id, streak
HAVING count(*) >= 3
