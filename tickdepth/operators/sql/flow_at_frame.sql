SELECT f.frame, s.snap_idx, s.ts, s.net_pull_stack, s.mean_pull_stack, s.total_ask_depth, s.total_bid_depth, s.es_price, s.imbalance_ratio, s.cum_flow FROM series s JOIN frames f USING (snap_idx) WHERE f.frame = 0
