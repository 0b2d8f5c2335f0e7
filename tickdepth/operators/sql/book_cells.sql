SELECT snap_idx, ts, future_strike, bid_depth, ask_depth, bid_depth - ask_depth AS imbalance, avg_pull_stack, n_rows FROM cells
