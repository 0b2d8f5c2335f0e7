WITH level_cells AS (
  SELECT snap_idx, future_strike,
         coalesce(sum(pull_stack), 0.0) AS net,
         coalesce(sum(CASE WHEN pull_stack > 0 THEN pull_stack END), 0.0) AS stack,
         coalesce(sum(CASE WHEN pull_stack < 0 THEN pull_stack END), 0.0) AS pull
  FROM sbook GROUP BY snap_idx, future_strike
)
SELECT future_strike, CAST(count(*) AS BIGINT) AS n_snapshots, sum(stack) AS stacking, sum(pull) AS pulling,
       sum(net) AS net_flow, CAST(count(CASE WHEN net < 0 THEN 1 END) AS BIGINT) AS pulled_snapshots
FROM level_cells GROUP BY future_strike
