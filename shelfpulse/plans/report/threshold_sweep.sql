-- uses: catalog_metrics
WITH settings AS (
    SELECT [5, 10, 20][n // 18 + 1] AS min_stock, [10, 20, 40][n // 6 % 3 + 1] AS min_coverage_pct,
           [600, 1200, 2400][n // 2 % 3 + 1] AS min_impressions, [25, 50][n % 2 + 1] AS factor_pct, n
    FROM range(54) combinations(n)
), passed AS (
    SELECT s.*, item_id, coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
           coalesce(orders / nullif(clicks, 0), 0) AS cr,
           sum(clicks) OVER w / nullif(sum(impressions) OVER w, 0) AS ctr_benchmark,
           sum(orders) OVER w / nullif(sum(clicks) OVER w, 0) AS cr_benchmark
    FROM settings s
    LEFT JOIN catalog_metrics
        ON stock_qty >= min_stock AND coverage_pct >= min_coverage_pct AND impressions >= min_impressions
    WINDOW w AS (PARTITION BY n)
)
SELECT min_stock, min_coverage_pct, min_impressions, factor_pct, count(item_id) AS eligible_count,
       count(*) FILTER (ctr_benchmark IS NOT NULL AND cr_benchmark IS NOT NULL
           AND (ctr < ctr_benchmark * (factor_pct / 100) OR cr < cr_benchmark * (factor_pct / 100))) AS review_count,
       ctr_benchmark, cr_benchmark
FROM passed
GROUP BY min_stock, min_coverage_pct, min_impressions, factor_pct, ctr_benchmark, cr_benchmark
