-- uses: facet_values
SELECT *
FROM (VALUES
    ('run', 'generated_at', '2026-04-13 09:00:00'),
    ('run', 'period', '06.04.2026 — 12.04.2026'),
    ('run', 'period_days', '7'),
    ('run', 'offset_days', '1'),
    ('thresholds', 'min_stock', '10'),
    ('thresholds', 'min_coverage_pct', '20'),
    ('thresholds', 'min_impressions', '1200'),
    ('filters', 'business_group', 'all'),
    ('filters', 'department', 'all'),
    ('filters', 'product_group', 'all'),
    ('filters', 'season', 'all'),
    ('filters', 'group_owner', 'all'),
    ('filters', 'collection', 'SS26' || chr(10) || 'Core')
) settings(section, key, value)
UNION ALL
SELECT 'filters', 'brand',
       coalesce(string_agg(value, chr(10) ORDER BY value) FILTER (value_no <= 30), 'all')
           || CASE WHEN count(*) > 30 THEN chr(10) || (count(*) - 30) || ' more' ELSE '' END
FROM facet_values
WHERE facet = 'brand'
