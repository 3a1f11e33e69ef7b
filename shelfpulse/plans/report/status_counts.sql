-- uses: item_verdicts
SELECT eligible, count(*) AS row_count FROM item_verdicts GROUP BY eligible
