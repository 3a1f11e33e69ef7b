-- uses: outlier_report
SELECT count(*) AS row_count, count(*) FILTER (manager <> 'Unassigned') AS known_managers,
       count(*) FILTER (manager = 'Unassigned') AS unknown_managers,
       count(*) FILTER (card_created <> '') AS dated_cards
FROM outlier_report
