SELECT CAST(row_number() OVER (ORDER BY ts) - 1 AS BIGINT) AS snap_idx, ts, net_pull_stack,
       sum(net_pull_stack) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_flow
FROM closed
