-- uses: run_verdicts
WITH RECURSIVE remaining AS (
    SELECT item_id, lower(product_group) AS peer_group, impressions, clicks, orders, ctr, cr, 1 AS step
    FROM run_verdicts
    WHERE run = 'default' AND eligible = 1
    UNION ALL
    SELECT item_id, peer_group, impressions, clicks, orders, ctr, cr, step + 1
    FROM (
        SELECT *, coalesce((ctr < sum(clicks) OVER g / nullif(sum(impressions) OVER g, 0) / 2)::INT
                           + (cr < sum(orders) OVER g / nullif(sum(clicks) OVER g, 0) / 2)::INT > 0, false) AS weak
        FROM remaining
        WINDOW g AS (PARTITION BY peer_group)
    )
    QUALIFY NOT weak AND bool_or(weak) OVER (PARTITION BY peer_group)
), compared AS (
    SELECT *, sum(clicks) OVER g / nullif(sum(impressions) OVER g, 0) AS ctr_benchmark,
           sum(orders) OVER g / nullif(sum(clicks) OVER g, 0) AS cr_benchmark,
           coalesce((ctr < ctr_benchmark / 2)::INT + (cr < cr_benchmark / 2)::INT > 0, false) AS weak
    FROM remaining
    WINDOW g AS (PARTITION BY peer_group, step)
), settled AS (
    SELECT peer_group, ctr_benchmark, cr_benchmark
    FROM compared
    GROUP BY peer_group, step, ctr_benchmark, cr_benchmark
    HAVING NOT bool_or(weak)
)
SELECT item_id, peer_group, removed_round, ctr_benchmark, cr_benchmark
FROM (SELECT item_id, peer_group, max(step) FILTER (weak) AS removed_round FROM compared GROUP BY item_id, peer_group)
LEFT JOIN settled USING (peer_group)
