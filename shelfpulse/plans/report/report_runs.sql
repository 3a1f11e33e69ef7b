-- The settings of every report that is checked: the default one, its variants and ten weekly ones.
SELECT *
FROM (VALUES
    ('default', DATE '2026-04-06', DATE '2026-04-12', 10, 20, 1200),
    ('filtered', DATE '2026-03-28', DATE '2026-04-10', 5, 30, 2000),
    ('activity', DATE '2026-04-06', DATE '2026-04-12', 10, 20, 1200),
    ('activity_in_stock', DATE '2026-04-06', DATE '2026-04-12', 10, 20, 1200),
    ('stock_only', DATE '2026-04-06', DATE '2026-04-12', 10, 20, 1200)
) runs(run, first_day, last_day, min_stock, min_coverage_pct, min_impressions)
UNION ALL
SELECT 'weekly', DATE '2026-02-02' + 7 * n::INT, DATE '2026-02-08' + 7 * n::INT, 10, 20, 1200 FROM range(10) weeks(n)
