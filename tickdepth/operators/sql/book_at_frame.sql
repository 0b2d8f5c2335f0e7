SELECT frame, snap_idx, strike_idx, future_strike, bid_depth, ask_depth, imbalance, avg_pull_stack FROM dense WHERE frame = 0
