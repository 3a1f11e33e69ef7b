-- uses: weekly_report_backfill
WITH later AS (SELECT report_date, item_id, coalesce(verdict, 'undefined') AS label FROM weekly_report_backfill),
earlier AS (SELECT * REPLACE (report_date + 7 AS report_date) FROM later)
SELECT report_date, coalesce(earlier.label, 'absent') AS from_verdict, coalesce(later.label, 'absent') AS to_verdict,
       count(*) AS item_count
FROM earlier FULL JOIN later USING (report_date, item_id)
WHERE report_date BETWEEN DATE '2026-02-16' AND DATE '2026-04-13'
GROUP BY ALL
