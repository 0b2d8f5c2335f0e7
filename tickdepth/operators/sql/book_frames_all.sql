SELECT s.snap_idx AS frame, s.snap_idx, k.strike_idx, k.future_strike,
       coalesce(c.bid_depth, 0.0) AS bid_depth, coalesce(c.ask_depth, 0.0) AS ask_depth,
       coalesce(c.bid_depth, 0.0) - coalesce(c.ask_depth, 0.0) AS imbalance,
       CASE WHEN c.n_rows IS NULL THEN 0.0 ELSE c.avg_pull_stack END AS avg_pull_stack
FROM snapshots s CROSS JOIN strikes k
LEFT JOIN cells c ON c.snap_idx = s.snap_idx AND c.future_strike = k.future_strike
