SELECT frame, strike_idx, future_strike, imbalance,
       CASE WHEN imbalance >= 0 THEN 'bid_heavy' ELSE 'ask_heavy' END AS imbalance_class,
       avg_pull_stack,
       CASE WHEN avg_pull_stack >= 0 THEN 'stacking' ELSE 'pulling' END AS flow_class
FROM dense
