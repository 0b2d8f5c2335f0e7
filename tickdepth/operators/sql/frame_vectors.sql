SELECT frame, snap_idx,
       list(ask_depth ORDER BY strike_idx) AS ask, list(bid_depth ORDER BY strike_idx) AS bid,
       list(imbalance ORDER BY strike_idx) AS imbalance, list(avg_pull_stack ORDER BY strike_idx) AS pull_stack
FROM dense GROUP BY frame, snap_idx
