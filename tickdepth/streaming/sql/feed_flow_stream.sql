SELECT ts, net_pull_stack, mean_pull_stack, total_ask_depth, total_bid_depth, es_price,
       (total_bid_depth - total_ask_depth) / (total_bid_depth + total_ask_depth + 1e-9) AS imbalance_ratio,
       n_rows
FROM closed
