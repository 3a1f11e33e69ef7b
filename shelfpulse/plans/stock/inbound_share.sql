-- uses: inbound_lines
SELECT snapshot_at, region, sum(units)::BIGINT AS qty,
       sum(units) / nullif(sum(sum(units)) OVER (PARTITION BY snapshot_at), 0) AS share
FROM inbound_lines
GROUP BY snapshot_at, region
