SELECT row_id, snap_idx, ts, side, future_strike, pull_stack, total_depth, mbo
FROM sbook WHERE snap_idx = 0 AND side = 'Ask'
