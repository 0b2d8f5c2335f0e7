SELECT snap_idx, ts, net_pull_stack, mean_pull_stack, total_ask_depth, total_bid_depth, es_price, imbalance_ratio, cum_flow FROM series
